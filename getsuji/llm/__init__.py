"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, `docs` is any DataFrame with an integer `doc_id` and a string `text`. Other columns are
never read. When an operator passes them through, its output columns overwrite input columns of the same name.
"""
