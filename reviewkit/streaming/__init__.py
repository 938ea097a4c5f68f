"""Structured Streaming jobs that keep the serving tables current as reviews arrive."""
