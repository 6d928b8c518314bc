"""Forecasting, estimation and anomaly detection models fitted on ledger data."""
