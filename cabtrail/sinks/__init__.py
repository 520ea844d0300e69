"""Keyed tables, search documents and export files."""
