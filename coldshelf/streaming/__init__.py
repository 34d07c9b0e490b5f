"""Incremental jobs on Structured Streaming.

Each job returns a `DataStreamWriter`: set a trigger and start it, or pass it to `drain`. Spark
replays a micro-batch if the query stopped before checkpointing it, so every write here is
idempotent. No job uses a watermark by default, because late data must never be dropped.
"""
