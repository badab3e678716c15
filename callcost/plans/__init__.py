"""Domain queries composed from operators: bookings, spend, gold reports, ingestion, state."""
