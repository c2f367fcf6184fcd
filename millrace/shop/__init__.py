"""Batch implementations of the business rules that populate the shop's source tables."""
