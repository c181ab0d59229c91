"""Operators that prepare a text corpus for training language models.

Most modules hold one operator over a ``documents`` table (doc_id, text, lang, source,
n_chars): ``line_dedup``, ``near_dedup``, ``exact_dedup``, ``fingerprints``, ``sharding``,
``decontamination``, ``toxicity``, ``substring_dedup``, ``quality``, ``lm_scores`` and
``mixing``. ``hard_negatives`` works on embeddings and ``prefix_trie`` on conversations.
``jobs`` runs the document operators over a folder of Parquet tables.
"""
