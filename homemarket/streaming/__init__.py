"""Structured Streaming jobs that process exports as they arrive.

Each job is a class with a ``start`` method, which takes the input streams and returns the running queries, and methods
that read its output. Checkpoints are stored under the job's folder, so restarts neither lose nor duplicate records.
By default a job processes all available data and then stops, which suits scheduled runs; pass
``every="10 minutes"`` to keep it running on a processing-time trigger.
"""
