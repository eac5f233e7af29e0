"""Readers of logs, commit logs and side tables."""
