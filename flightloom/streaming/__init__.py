"""Structured Streaming jobs whose results are independent of input order, batch boundaries and restarts."""
