"""Readers and writers for input tables, incoming CSV exports, run artifacts and output tables."""
