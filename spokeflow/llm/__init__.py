"""Prepare text corpora for language-model training: filtering, deduplication, archives and mixing.

Operators take documents as a DataFrame with ``doc_id BIGINT`` and ``text STRING``. Other columns,
regardless of name, are ignored or passed through unchanged. Null text is treated as empty.
"""

from spokeflow.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
