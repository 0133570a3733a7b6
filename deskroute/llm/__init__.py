"""Corpus preparation for language model training: scoring, filtering, deduplication, archiving and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Reporting operators return their own schema and
ignore extra columns. Operators that filter or rewrite documents preserve the input columns, regardless of their names.
"""

from deskroute.session import pickle_module_by_value

pickle_module_by_value(__name__)
