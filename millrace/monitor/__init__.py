"""CDC monitoring: change volume, capture lag and data profiling."""
