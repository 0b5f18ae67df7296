"""Readers and parsers of landed data."""
