"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Operators read only the columns
they require, so extra columns may have any name. Ids may be duplicated or null: every row is treated as a document.
The ``queries`` module applies each operator to the tables in a data directory.
"""
