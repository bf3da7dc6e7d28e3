"""Directories on the shared file system, and tables with atomic updates."""
