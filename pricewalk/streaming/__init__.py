"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Each query processes the available files and then stops, unless a trigger interval is given. It
resumes from its checkpoint in the warehouse without losing or duplicating rows.
"""
