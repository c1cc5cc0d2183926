"""Structured Streaming jobs over the versioned quote log."""
