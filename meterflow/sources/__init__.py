"""Where data comes from and goes to: tables, the message bus, stage sinks."""
