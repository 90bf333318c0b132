"""Graph algorithms over edge tables with ``BIGINT`` columns ``source`` and ``target``.

Each runs distributed regardless of graph size, and discards an iteration's table once the next one completes.
"""
