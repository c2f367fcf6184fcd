"""Declarative job configuration: source table constraints and stage specs."""
