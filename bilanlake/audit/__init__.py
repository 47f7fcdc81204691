"""Audit reports on loads, rows dropped during cleaning and changes between snapshots."""
