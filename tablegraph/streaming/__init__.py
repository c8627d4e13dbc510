"""Structured Streaming jobs that update import sets and stored graphs as files arrive.

Each job returns its started query. A stopped query resumes with exactly-once semantics from the
checkpoint stored in its target directory.
"""
