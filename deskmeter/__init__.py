"""Helpdesk ticket and service-level analytics on Spark."""

__version__ = "0.3.0"
