"""Incremental ingestion with Structured Streaming.

Every stream runs with ``trigger(availableNow=True)``: it takes what has
landed (in batches capped by ``maxFilesPerTrigger``), stops by itself, and is
awaited before anything reads its output.  Each table keeps its data,
checkpoint, stored schema and batch log under one folder, so a reset removes
them together.
"""
