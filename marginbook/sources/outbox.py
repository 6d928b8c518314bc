"""Transactional outbox for pending notifications. The library does not send them itself.

Each message has a unique ``message_key`` and a ``payload``, the JSON body for a chat webhook.
Messages are committed atomically with the results that triggered them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginbook.sources.store import Store, TableWrite

OUTBOX = "outbox"


def build_outbox_write(store: Store, messages_df: DataFrame) -> TableWrite:
    """Build a write that appends only messages whose key is not already in the outbox."""
    return store.appending_new(
        OUTBOX, messages_df.select("message_key", "payload"), ["message_key"]
    )
