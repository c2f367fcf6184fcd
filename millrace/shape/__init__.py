"""The shape zone: current state, history and transactions rebuilt from change events."""
