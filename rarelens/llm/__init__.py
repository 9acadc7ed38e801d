"""Prepare text corpora and chat logs for training language models.

Operators take a DataFrame of documents with a ``text`` column and, for cross-document operations, an integer
``doc_id``. Null text is always treated as empty, and invalid UTF-8 never causes a failure. Operators that add
columns overwrite input columns of the same name and leave all others unchanged, including nulls. `rarelens.llm.jobs`
applies each operator to the tables in a data folder.
"""
