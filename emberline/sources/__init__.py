"""Readers and writers for tables, CSV, JSON documents and stored state."""
