"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Each operator reads only its documented columns,
so extra columns can have any name. Reporting operators return only their own output columns, while filtering
operators return input rows unchanged. The rest of the library does not depend on this package.
"""
