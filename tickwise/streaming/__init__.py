"""Structured Streaming jobs: raw landing, window-metric revisions, revision merging."""
