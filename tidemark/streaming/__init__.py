"""Continuous versions of the loads and facts, as Structured Streaming queries."""
