"""Reusable DataFrame operators: panels, point-in-time windows, events, calendar, profiling."""
