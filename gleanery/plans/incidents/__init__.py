"""Incident reports from paginated search results."""
