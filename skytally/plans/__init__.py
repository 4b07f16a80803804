"""Batch pipelines, with one package per domain.

In each package, plans are DataFrame transformations, jobs read from and write to storage, and
`queries` runs both against a data directory containing the standard tables.
"""
