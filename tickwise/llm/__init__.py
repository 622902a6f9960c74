"""Operators that prepare text corpora for language-model training.

They clean, deduplicate, score, tokenize and pack documents.  Every operator
takes and returns DataFrames; nothing outside this subpackage imports it.
"""
