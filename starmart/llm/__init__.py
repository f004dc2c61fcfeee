"""Operators that prepare web-scale text for training language models.

Each module holds one operator with its own interface; ``queries`` applies
them to whole tables and derives the columns that reports and audits read.
"""
