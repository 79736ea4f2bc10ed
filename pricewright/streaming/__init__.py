"""Structured Streaming jobs that incrementally update a stored result as files arrive.

Each job takes a streaming DataFrame and a folder for its output and checkpoint, and returns the
running query. When restarted on the same folder, it resumes without losing or duplicating rows.
By default it processes the available data and stops; pass a trigger interval as ``every``, such as
``"1 minute"``, to keep it running.
"""
