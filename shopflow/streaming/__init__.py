"""Structured Streaming jobs over the event feed and landed raw files.

Every job keeps its progress and state in a checkpoint folder, so it can be stopped and started
again without losing or double-counting rows, and publishes its result table through
``foreachBatch`` writes that are idempotent per micro-batch.
"""
