"""Structured Streaming jobs that update tables as reports and plans arrive.

Corrections can arrive days or years late, so no job sets a watermark or drops late rows.
Every job resumes from the checkpoint in its output folder without data loss or duplicates.
"""
