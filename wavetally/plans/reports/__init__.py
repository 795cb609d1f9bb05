"""Service and cancellation reports, with jobs for scheduled runs, diagnostics and exports."""
