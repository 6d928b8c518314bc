"""Queries that run the streaming jobs until all available input is processed."""
