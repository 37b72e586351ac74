"""Structured Streaming jobs whose results do not depend on batching, arrival order or restarts.

None of them sets an event-time watermark, because late data must never be dropped. Unbounded
state is therefore kept in lake tables rather than in the executors' state stores.
"""
