"""Structured Streaming jobs: daily files arriving one after another.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off without skipping or repeating a file.
"""
