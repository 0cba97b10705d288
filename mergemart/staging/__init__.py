"""Flatten raw API responses into staging tables, from which any load can be replayed."""
