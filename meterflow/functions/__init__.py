"""Column-level building blocks: payload parsing and time arithmetic."""
