"""Composed jobs (refresh, retrain, feed normalization, warehouse loads) and their table-level entry points."""
