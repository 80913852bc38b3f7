"""Structured Streaming versions of cleaning, reports and the audit log."""
