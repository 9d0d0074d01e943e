"""Training-data operations: language, duplicates, mixing, sharding, packing and search over text corpora.

Every module holds one operator that takes and returns DataFrames, plus a thin job that applies it to
a stored table.  Nothing outside this subpackage imports it.
"""
