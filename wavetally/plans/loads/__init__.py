"""Incremental loads into stored tables. Every load is idempotent and safe to interrupt."""
