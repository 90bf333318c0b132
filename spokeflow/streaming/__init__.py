"""Structured Streaming jobs. Each resumes from its checkpoint and returns the started query.

By default a query processes all available data and then stops; with ``interval`` it keeps running.
No job sets a watermark, because trips and notifications can arrive months late and must not be dropped.
"""
