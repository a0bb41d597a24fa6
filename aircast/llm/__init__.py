"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames over a ``documents`` table
(``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``) or a ``pages`` table
(``page_id``, ``url``, ``html``) and reads only the columns it needs.  Operators
that change or drop documents keep all other columns as they are; those that add
columns say which.  Functions that take ``(spark, data_dir)`` run an operator over a
whole landed table.
"""
