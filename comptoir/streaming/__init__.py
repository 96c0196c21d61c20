"""Tables that are maintained incrementally from streams of raw rows.

Arbitrarily late data is accepted, so no watermark could ever evict a job's state. State is
therefore stored in Parquet tables alongside the output rather than in executor memory.
Results are independent of arrival order, batch sizes and restarts.
"""
