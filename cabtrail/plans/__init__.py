"""Whole jobs (batch) and the catalog of named queries over a data folder."""
