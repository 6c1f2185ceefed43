"""Structured Streaming versions of the landing and the running reports.

Every query keeps its progress in a checkpoint folder and publishes through
``foreachBatch`` into a table partitioned by micro-batch id, overwriting that
batch's partition. A micro-batch replayed after a restart therefore replaces
its own earlier output instead of adding to it, which makes each sink
exactly-once on top of Spark's at-least-once batch replay.
"""
