"""Payer journal analytics: wave progress, cancellations and payer identity resolution."""
