"""Models trained on the migration's history, using only data from before the split day."""
