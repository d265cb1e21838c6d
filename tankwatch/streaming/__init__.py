"""Structured Streaming jobs: the dashboard's polling re-aimed as incremental streams.

Each stream keeps a bounded per-key state (one row per tank, site or alarm),
writes its output to checkpointed sinks, and has a batch twin in
``tankwatch.jobs`` that it agrees with once its input is drained.
"""
