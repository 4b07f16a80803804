"""Monitoring checks for providers, collectors and the data they deliver."""
