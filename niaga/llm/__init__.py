"""Operators for preparing text corpora to train language models.

Each module holds one operator that takes DataFrames and parameters;
``niaga.llm.jobs`` applies them to a folder of tables. Nothing else in the
library imports this package.
"""
