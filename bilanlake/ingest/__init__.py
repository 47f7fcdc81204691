"""Ingestion from upstream sources into history tables: land, catalogue, convert, load, refresh."""
