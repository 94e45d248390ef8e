"""Streaming jobs that consume a live log. Each job checkpoints to its output folder and resumes from there."""
