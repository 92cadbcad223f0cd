"""Idempotent writers. Each can be rerun, even after an interruption, without duplicating rows."""
