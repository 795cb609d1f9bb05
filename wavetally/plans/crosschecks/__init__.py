"""Reconciliation checks that find discrepancies between the service snapshots and the journal."""
