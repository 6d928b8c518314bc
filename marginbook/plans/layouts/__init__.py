"""Queries on read-optimized table layouts, and their SQL equivalents."""
