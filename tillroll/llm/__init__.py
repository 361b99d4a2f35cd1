"""Operations on text corpora for training language models.

Near-duplicate and repeated-text removal, toxicity and quality scores,
benchmark decontamination, sharding, exact vector search and byte-level
tokenization, all as Spark jobs over a ``documents`` table
(``doc_id, text, lang, source, n_chars``).
"""
