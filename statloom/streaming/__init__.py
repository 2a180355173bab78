"""Structured Streaming jobs: exactly-once sinks, event-time counts with
late data, running per-agent aggregates and streaming model scoring."""
