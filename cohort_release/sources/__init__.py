"""Readers and writers. The writers never overwrite existing data."""
