"""Structured Streaming versions of the batch jobs.

Late data is never dropped, so watermarks cannot be used to evict state. State that grows with the data is kept in
warehouse tables instead, and each micro-batch reads and rewrites only the affected partitions.
"""
