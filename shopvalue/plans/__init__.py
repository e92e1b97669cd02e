"""Composite batch jobs that write tables and files."""
