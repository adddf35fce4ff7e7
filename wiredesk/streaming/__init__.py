"""Structured Streaming jobs. Each stores its checkpoint under its output folder and resumes from it."""
