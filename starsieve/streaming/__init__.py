"""Structured Streaming jobs: continuous validation and scoring of candidates."""
