"""Structured Streaming over revenue events.

``windows`` holds the window sums and the late-row rule as plain plans;
``jobs`` the streaming queries (update-mode totals with a durable latest value,
append-mode closed windows, exactly-once ingest); ``replay`` feeds a stored
table to a stream slot by slot.
"""
