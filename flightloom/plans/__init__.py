"""Batch jobs that compose sources, operators and sinks into pipelines and write their results."""
