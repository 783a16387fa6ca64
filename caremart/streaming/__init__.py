"""Continuous loads with Structured Streaming.

Hospital records can arrive years late and none may be dropped, so no stream sets a watermark.
Every stream has a checkpoint in its warehouse and resumes from it without losing or duplicating
rows. Each `start_*` function returns the running query. By default it processes all available
data and stops; given a trigger interval in `every` (such as "5 minutes"), it keeps running.
"""
