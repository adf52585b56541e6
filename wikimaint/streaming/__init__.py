"""Structured Streaming jobs that follow arriving rows of the wiki tables.

Each job reads one table as a file stream, joins it with static tables and
writes through a checkpointed sink, so a stopped job resumes where it left
off and never loses or repeats a row.
"""
