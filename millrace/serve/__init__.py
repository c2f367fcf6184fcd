"""The serve zone: the shop's fact tables, aggregates and payment failure model."""
