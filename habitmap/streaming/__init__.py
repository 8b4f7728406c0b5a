"""Structured Streaming jobs.

Each `start_...` function takes a stream and an output folder, which holds the job's tables and its
checkpoint, and returns the running query. Restarting on the same folder resumes without losing or
duplicating rows. With a trigger interval the query keeps running; without one it processes the
available data and stops.

Feeds deliver duplicates and rows that are weeks late, so no job uses a watermark: it would drop
late rows and evict deduplication state. The trade-off is that state grows with the number of IDs.
"""
