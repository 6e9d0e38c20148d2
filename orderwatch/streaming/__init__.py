"""Structured Streaming jobs that keep stored tables up to date as rows or files arrive.

Each ``start_*`` function takes streaming DataFrames and a store, and returns the running query. The
checkpoint is kept in the store alongside the tables. Keyed state is held in Spark's state store, and buffered rows in
partitioned tables, from which a micro-batch reads only the affected partitions.
Late data is never dropped, and replaying a micro-batch after a restart is idempotent.
"""
