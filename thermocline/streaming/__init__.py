"""Structured Streaming jobs over the reading topic and the prediction log.

All of them checkpoint their progress, write micro-batches idempotently (one
folder per batch id, overwritten on replay) and are built from the same
operators as the batch jobs, so a stream and a batch over the same rows give
the same result.
"""
