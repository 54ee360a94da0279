"""Streaming jobs that update tables incrementally as landing files arrive.

Late data is never dropped: instead of relying on a watermark, each job keeps the state it needs to apply late rows in
a table alongside its output. Results are therefore independent of arrival order, batch size, duplicates and restarts.
"""
