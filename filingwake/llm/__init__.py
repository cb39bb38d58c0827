"""Prepare a text corpus for language model training: filtering, deduplication, scoring, mixing and encoding.

Operators read only the columns they reference, so extra input columns never collide with their internal
ones. Operators that return documents preserve every column and modify only `text`.
"""
