"""Inventory, loading and pairwise comparison of archived spreadsheet exports."""

PAYER_HEADER = "PLATCE_ID"
