"""Structured Streaming jobs for feed files, entity events, lifecycle messages and logs."""
