"""Data quality checks for service loads: volume, shape, keys and timeliness."""
