"""Text corpus preprocessing for language-model training.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. They read only their
documented columns, so extra columns may have any name. They accept empty tables, treat null text as
empty unless stated otherwise, and never truncate texts. Filters keep or drop rows by ``doc_id``, so
rows with the same ``doc_id``, including null, are treated as duplicates of one document.
"""
