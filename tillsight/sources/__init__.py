"""Readers and writers for the landed tables, files and streams."""
