"""Structured Streaming jobs: the routed report, native reports and landing."""
