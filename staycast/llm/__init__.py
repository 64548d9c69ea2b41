"""Operators that prepare a text corpus for training language models.

A documents DataFrame has an integer ``doc_id`` column and a ``text`` column. Other columns are never read,
regardless of name: each operator either drops them or passes them through unchanged.
"""
