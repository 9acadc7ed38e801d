"""Structured Streaming jobs that watch an input directory.

Each job stores its checkpoint under its target, so restarting with the same target resumes without data loss or
duplicates. By default, a job processes all available files and stops; see `TriggerConfig`.
"""
