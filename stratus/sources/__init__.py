"""Readers of input tables, station files and station bundles, and result-table writers."""
