"""Totals and day-over-day changes for the daily service snapshots."""
