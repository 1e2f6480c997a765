"""Structured Streaming versions of the cleaning and KPI jobs."""
