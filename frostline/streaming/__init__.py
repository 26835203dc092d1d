"""Structured Streaming jobs over delivered observation lines, restart-safe through checkpoints."""
