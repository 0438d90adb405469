"""Readers (declared schemas only) and writers for the jobs' inputs and outputs."""
