"""Structured Streaming versions of the counts: feed lines and listing entries as streams.

Each job keeps its progress and aggregation state in a checkpoint folder, so a restart
neither recounts nor loses lines, and writes to a results table through an idempotent
per-partition upsert, so a micro-batch replayed after a failure changes nothing.
"""
