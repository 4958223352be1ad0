"""Structured Streaming jobs: continuous silver, counts, quarantine and loads.

Every job keeps its progress in a checkpoint folder and writes through
idempotent sinks: file sinks with their own commit log, or ``foreachBatch``
writes that replace the micro-batch's own partition, so a batch replayed
after a failure or restart neither loses nor doubles rows.
"""
