"""Data sources and sinks: schemas, the ledger, stores, databases, exports and the outbox."""
