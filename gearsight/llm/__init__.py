"""Operators for preparing text corpora for language-model training.

Each module holds one operator that works on any DataFrame with the columns it
names; ``jobs`` applies them to the stored tables of a folder.
"""
