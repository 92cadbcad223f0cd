"""Delay and traffic models. Each is fitted on aggregated sums or counts, so training scans the flights once."""
