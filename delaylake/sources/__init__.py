"""Readers: landed tables, lake layers, event streams, feed files, warehouse tables and CSV exports."""
