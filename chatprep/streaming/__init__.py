"""Structured Streaming versions of the jobs: file sources, restartable checkpoints, and sinks that
stay correct when a micro-batch is replayed after a stop."""
