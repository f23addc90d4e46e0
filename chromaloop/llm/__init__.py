"""Operators that prepare text corpora for training language models.

Every operator is a function from DataFrames to DataFrames over a table of
documents (``doc_id``, ``text`` and whatever else it carries) or of
conversations.  :mod:`chromaloop.llm.queries` applies them to whole tables of a
data folder.  Nothing outside this subpackage depends on it.
"""
