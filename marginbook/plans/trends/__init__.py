"""Daily time series, trend statistics and rankings per org."""
