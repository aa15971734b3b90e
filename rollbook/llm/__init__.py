"""Operators that prepare text for language model training. Nothing else in the library depends on them.

Documents have ``doc_id`` and ``text`` columns, pages have ``page_id``, ``url`` and ``html``, and embeddings
have ``vec_id`` and ``embedding``. When an operator passes other columns through, its output columns overwrite
any with the same name. Jobs that use these operators should start with ``tasks.corpus_job``.
"""
