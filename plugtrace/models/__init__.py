"""Models trained on fleet history using distributed aggregation."""
