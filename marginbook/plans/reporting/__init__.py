"""Profit statements and exports by title, period, company, month and quarter."""
