"""Structured Streaming jobs that keep a store's tables up to date.

Each ``start_*`` function returns the running query. By default it processes all available data and stops, to
be restarted by a scheduler; with ``every="1 minute"`` it keeps running. Checkpoints are kept in the store,
so a restart resumes without losing or duplicating rows. No job uses a watermark, since lateness is either
determined per code or unbounded, and no result depends on micro-batch boundaries.
"""
