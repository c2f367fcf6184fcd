"""Build change events from snapshots, database logs and serialized messages."""
