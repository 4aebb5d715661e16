"""Structured Streaming jobs.

Each job processes all available input and then returns. When rerun with the same ``output_dir``,
on a schedule or after a failure, it resumes from its checkpoint.
"""
