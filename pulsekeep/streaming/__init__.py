"""Structured Streaming jobs that consume the heartbeat log and the status feed."""
