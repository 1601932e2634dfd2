"""Operators that turn a corpus of documents into training data for language models.

Documents are DataFrames with `doc_id` and `text` columns. Per-document operators are column functions, so they work on
any DataFrame and leave its other columns unchanged. Cross-document operators read only the columns they specify.
`jobs` applies each operator to the tables in a data directory.
"""
