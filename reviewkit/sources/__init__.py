"""Readers and writers: raw tables, CSV files, document collections, keyed tables."""
