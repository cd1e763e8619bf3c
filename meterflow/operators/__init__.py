"""DataFrame-to-DataFrame operators over bus records and readings."""
