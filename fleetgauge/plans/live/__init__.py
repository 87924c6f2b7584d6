"""Streaming jobs. Each has a function that accepts any stream and a wrapper that replays a stored table through it."""
