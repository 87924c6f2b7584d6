"""Data sources: stored tables, raw logger files, topics and replays. Schemas are never inferred."""
