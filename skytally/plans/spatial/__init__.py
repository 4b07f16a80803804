"""Spatial weather analysis: neighbouring cities, gridded maps and rain areas."""
