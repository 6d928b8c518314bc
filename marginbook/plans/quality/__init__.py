"""Data quality audits, scorecards and reconciliations."""
