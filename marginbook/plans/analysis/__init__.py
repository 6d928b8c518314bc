"""Approximate aggregations, forecasting and clustering."""
