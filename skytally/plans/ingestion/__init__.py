"""Ingestion of raw polls into the keyed table and the lake as canonical observations."""
