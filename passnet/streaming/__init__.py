"""Structured Streaming jobs that update tables incrementally.

Each job processes all available input and returns or, given a trigger ``interval`` such as '10 minutes', keeps running.
Checkpoints are stored alongside the output, so a restarted job resumes where it stopped.
"""
