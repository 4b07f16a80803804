"""Collect, store, monitor and forecast weather observations with Apache Spark."""

from skytally.session import build_session, configure

__all__ = ["build_session", "configure"]
