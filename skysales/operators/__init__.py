"""Reusable distributed operators: skew-safe joins, fan-out aggregates, quantiles, checks."""
