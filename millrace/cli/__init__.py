"""Command-line interface, run with ``python -m millrace``."""
