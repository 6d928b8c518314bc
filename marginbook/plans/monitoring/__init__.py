"""Alerts, comparisons and digests for the notification outbox."""
