"""Structured Streaming versions of the hit ingest and the running hit counters.

Every query keeps its progress and state in a checkpoint folder and writes
through an idempotent sink, so a stopped query restarts where it stopped
without losing or repeating rows. Hits may arrive up to days after their
time; the event-time watermark is set wider than that so no hit is dropped
for lateness, and repeats arriving later still collapse.
"""
