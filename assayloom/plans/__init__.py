"""Batch jobs, grouped by subject area.

Every job takes ``(spark, source)`` and returns a DataFrame. A job that writes tables also takes an
``output_dir``; without one it does a dry run in a temporary directory that is deleted when the
application exits. Each subpackage lists its jobs in ``__all__``.
"""
