"""Structured Streaming jobs that incrementally update a stored result as files arrive.

Corrections arrive days late and matter most, so no job uses a watermark. Each converges to the
result of a batch run over the same rows, regardless of arrival order or micro-batch boundaries.
"""
