"""Infer column types and stage specs from data."""
