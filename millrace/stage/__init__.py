"""The stage zone: typed, date-partitioned history tables loaded from a spec."""
