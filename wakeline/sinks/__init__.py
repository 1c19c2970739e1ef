"""Idempotent sinks that tolerate retried or interrupted writes."""
