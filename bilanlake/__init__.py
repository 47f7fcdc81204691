"""Spark pipeline that builds a risk mart from financial statement and company register snapshots."""

__version__ = "0.1.0"
