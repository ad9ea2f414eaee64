"""Structured Streaming jobs that maintain the same tables as the batch jobs.

A correction may arrive years after its request, so no job uses a watermark or drops late data.
Deduplication state lives in the tables rather than in the state store, and micro-batch writes are
idempotent, so a job can be stopped at any point and resumed from its checkpoint.
"""
