"""Preparation of text corpora for training language models.

Every operator takes DataFrames with the columns of ``documents`` (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``) and returns DataFrames.
"""
