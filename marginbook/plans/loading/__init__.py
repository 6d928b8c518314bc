"""Data ingestion into the lake and the ledger."""
