"""Structured Streaming jobs: snapshot deliveries, scoring requests and live scoring."""
