"""Structured Streaming jobs that keep panels and forecasts current as deliveries arrive."""
