"""Preparation of language-model training text: filters, deduplication, mixing, packing.

Every operator takes a DataFrame of documents (``doc_id``, ``text``, ``lang``,
``source`` and any further columns) and returns a DataFrame.  Nothing else in the
library imports this subpackage.
"""
