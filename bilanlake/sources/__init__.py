"""Readers and writers for files, the landing zone and warehouse tables."""
