"""Structured Streaming jobs. Each job checkpoints to its own directory and resumes from there on restart."""
