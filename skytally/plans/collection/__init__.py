"""Data collection: build requests from city lists, land responses, publish messages and update city snapshots."""
