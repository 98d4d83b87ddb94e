"""Structured Streaming versions of the jobs, for continuously arriving receipts.

Each job takes streaming DataFrames and returns its running queries. If the trigger interval
``every`` is set, such as ``"1 minute"``, they run until stopped; otherwise they process the
available data and stop. No job uses a watermark, so late data is never dropped.
"""
