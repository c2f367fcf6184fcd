"""Column expressions for timestamps, monetary amounts, JSON strings and change event envelopes."""
