"""Structured Streaming versions of the batch jobs.

Late events are always accepted and stored ids never expire, so there is no event-time watermark. State that would grow
with every event or request lives in the target table: each micro-batch is aggregated, joined to the affected rows, and
written in a single commit. Spark's state store holds only recent ids, to drop duplicates before they reach the catalog.
Replaying a batch is idempotent.
"""
