"""Structured Streaming jobs over landed webhook files and appended raw spend.

Every stream keeps its progress in a checkpoint folder, so a stopped query resumes where it
left off: the file source remembers which files it has read, stateful operators keep their
state there, and file-table sinks commit each micro-batch exactly once. ``bounded=True``
processes what is available now and stops (backfills, scheduled runs); otherwise a query
triggers every ``interval``.
"""
from callcost.streaming.cost import cost_per_booking_stream, run_until_stopped
from callcost.streaming.state import invitee_state_stream

__all__ = [
    "cost_per_booking_stream",
    "invitee_state_stream",
    "run_until_stopped",
]
