"""Structured Streaming forms of the jobs: running maxima and incremental price loads."""
