"""Checkpointed, replay-safe streaming jobs over the message bus."""
