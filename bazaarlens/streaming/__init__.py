"""Structured Streaming jobs over the marketplace tables.

Each job reads a table folder as a file stream, keeps its progress and state in
a checkpoint folder and writes to a target folder, both below the session's
shared checkpoint folder unless the caller names them. Restarting a job with the
same folders resumes from the last committed micro-batch.
"""
