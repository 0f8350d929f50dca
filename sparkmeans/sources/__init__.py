"""Readers: stored tables, raw delimited lines and delimited files."""
