"""Prepare text for training language models: filter, deduplicate, mix, tokenize, score and shard.

A documents table has an integer ``doc_id`` column and a ``text`` column. Unless an operator says
otherwise, words are delimited by ASCII whitespace and null text is treated as empty.
Intermediate tables are written to ``spark.checkpoint.dir``, so every job tolerates executor loss.

Nothing else in the library depends on this package.
"""
