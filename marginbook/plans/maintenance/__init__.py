"""Table maintenance: lookups, updates, deletes, restores and retention."""
