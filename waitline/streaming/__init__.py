"""Structured Streaming versions of the recurring jobs.

Each job is a file-source stream processed with ``foreachBatch``; every
batch writes are keyed or versioned by batch id so that a replayed batch
(at-least-once delivery after a failure) changes nothing, and the stream's
checkpoint lets a restart resume where it stopped.
"""
