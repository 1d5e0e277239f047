"""Preparing text corpora for training language models, as Spark jobs.

Every operator takes and returns DataFrames. Nothing else in the library imports this subpackage.
"""
