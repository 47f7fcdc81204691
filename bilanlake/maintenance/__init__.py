"""Maintain tables derived from the history: clean tables, the mart export, retention and merges."""
