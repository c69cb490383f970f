"""Streaming jobs: continuous request scoring with exactly-once responses."""
