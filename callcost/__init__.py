"""Booking attribution on Apache Spark.

Lands meeting-booking webhooks and daily ad-spend files as raw tables, flattens them into
booking and spend tables, and reports bookings and cost per booking for each marketing
channel. Every step is a DataFrame function; the modules are:

- ``functions``: column expressions (JSON paths, instants, text normalisation)
- ``sources``: readers for landed files, spend indexes and object listings
- ``operators``: reusable DataFrame operators (parse, explode, marks, merges, graphs)
- ``plans``: the domain queries, composed from operators
- ``streaming``: Structured Streaming versions of landing, flattening and counting
- ``jobs``: runnable entry points that read the input tables from a folder
"""

from callcost.config import Layers, scratch_root

__all__ = ["Layers", "scratch_root"]
