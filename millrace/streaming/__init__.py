"""Structured Streaming jobs that incrementally update warehouse tables.

Each job takes a streaming DataFrame and a warehouse and returns the running query. Offsets and
state are checkpointed in the warehouse folder, so a restarted job resumes where it stopped. No job
uses a watermark, so late data is never dropped.
"""
