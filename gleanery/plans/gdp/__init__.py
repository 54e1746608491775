"""Hourly snapshots of a GDP table, with regions and two reports."""
