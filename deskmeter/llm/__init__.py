"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. Each operator reads only the columns it names, so extra
input columns never collide with its internal ones. Operators that return documents preserve the input columns exactly.
"""
