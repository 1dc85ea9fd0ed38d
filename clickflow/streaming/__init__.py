"""Structured Streaming jobs over landed event files.

Sources are file streams read oldest file first, many small files per trigger;
of the copies of a key in one trigger, the earliest landed is its first arrival.
State lives in the checkpoint folder and survives restarts. Results that cannot be kept as a
running aggregate (distinct users, gap sessions) are recomputed for the
affected days or users only, from a stored table of the deduplicated
events, and written back with dynamic partition overwrite.
"""
