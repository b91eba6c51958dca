"""Operators that prepare text corpora, embeddings and chats for training language models.

Every operator takes and returns DataFrames. Work on the bytes of texts runs in Arrow batches on
the executors (see ``texts``); joins, groupings and minima stay in Spark SQL. Each operator's docstring
says which columns it returns and what becomes of nulls, ties and repeated rows.
"""
