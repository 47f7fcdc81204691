"""Test suite for bilanlake."""
