"""Structured Streaming versions of the funnel, spend and attribution jobs."""
