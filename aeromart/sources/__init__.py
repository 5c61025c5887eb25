"""Readers and writers for feeds, CSV files, databases, warehouse tables and scratch storage."""
