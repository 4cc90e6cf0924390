"""Structured Streaming jobs that incrementally update stored tables.

Each job stores its checkpoint in its output folder. By default it processes all available data and returns the table;
the next run resumes from the checkpoint. Results are independent of arrival order, batch sizes and restarts, so there
are no watermarks: late data is never dropped.
"""
