"""Readers and writers for files and tables."""
