"""Structured Streaming utilities: restartable jobs, event-time state, historical replay and monitoring."""
