"""Data quality checks: cross-zone reconciliation and source constraint validation."""
