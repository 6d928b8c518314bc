"""End-to-end jobs that read a ``source``, apply operators, and commit to the ``target`` store.

A source is a plain directory of Parquet tables or a store containing a ledger; reports, exports
and notifications also accept a JDBC URL. Each job commits its writes atomically, so an interrupted
job can safely be rerun.
"""
