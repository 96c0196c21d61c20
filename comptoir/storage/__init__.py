"""Output storage: atomically updated catalog tables and Parquet exports.

Replaced data is retained temporarily so that in-flight reads can finish and a bad build can be inspected. A process
deletes only old builds that it wrote itself; the storage owner is responsible for expiring builds from earlier runs.
"""
