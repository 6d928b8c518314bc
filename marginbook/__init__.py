"""Sales, cost and gross-profit analytics for a warehouse business, on Apache Spark."""

from marginbook.frames import work_area
from marginbook.periods import Period
from marginbook.session import build_session
from marginbook.sources.lake import open_ledger
from marginbook.sources.ledger import Book, Ledger
from marginbook.sources.store import Store

__all__ = [
    "Book",
    "Ledger",
    "Period",
    "Store",
    "build_session",
    "open_ledger",
    "work_area",
]
