"""Comparison of two saved Detail exports and analysis of their differences."""

# An export is expected to have one row per payer.
PAYER_KEY = ("platce_id",)
