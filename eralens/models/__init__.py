"""Models fitted on feature records."""
