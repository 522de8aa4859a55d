"""Operators that prepare text corpora for language-model training.

Documents are tables with an integer ``doc_id`` and a ``text`` column; every
operator reads whole texts, keeps its work on the executors and returns a
DataFrame.  ``queries`` holds one job per operator over a folder of tables.
"""
