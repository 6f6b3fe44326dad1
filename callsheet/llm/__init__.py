"""Text corpus preprocessing for language model training.

A *documents* table has an integer ``doc_id`` column and a ``text`` column. Both are nullable, and
ids need not be unique. Other columns are ignored or passed through unchanged, regardless of name.
"""
