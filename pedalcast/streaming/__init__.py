"""Structured Streaming jobs that incrementally update tables as files arrive.

Late data is always processed, so no job uses a watermark. Each job checkpoints to its output
directory and resumes from there on restart without losing or duplicating rows.
"""
