"""Idempotent batch jobs that move data between warehouse tables."""
