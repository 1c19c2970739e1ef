"""Batch and streaming readers for the telemetry feeds."""
