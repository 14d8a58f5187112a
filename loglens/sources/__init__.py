"""Readers and writers for the log tables and files."""
