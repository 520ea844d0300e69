"""Readers of the position feed and of stored tables, batch and streaming."""
