"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames of any size: quality rules, near-duplicate
links, benchmark decontamination, repeated-passage removal, licence scans, web archives,
token-id files, chat formatting, sequence packing and token counts. ``queries`` applies them
to the tables of a folder.
"""
