"""Structured Streaming jobs. Each takes a streaming DataFrame and a directory, and returns the started query.

A job restarted on the same directory resumes from its checkpoint without losing or duplicating rows.
There are no watermarks: rows can arrive more than a year late and must still be processed.
"""
