"""Report plans: the five published reports, the daily run and derived analyses."""
