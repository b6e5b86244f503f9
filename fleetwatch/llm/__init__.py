"""Preparing text corpora for language-model training, as Spark jobs.

Deduplication of lines, passages, documents and embeddings, quality and
language-model scores, personal-data detection, byte-pair encoding and packing
into training sequences. Each module holds one operator on DataFrames;
``queries`` applies them to a folder of tables.
"""
