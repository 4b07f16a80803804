"""Maintenance jobs and history queries for the lake, the keyed table and derived tables."""
