"""Readers for text files, zip archives and the stored tables."""
