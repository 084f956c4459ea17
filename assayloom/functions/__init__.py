"""Scalar functions. Invalid input returns null instead of failing the job."""
