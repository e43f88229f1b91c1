"""LLM training data preparation: filtering, deduplication, tokenization and sharding.

Operators read the columns ``doc_id`` and ``text``, or ``vec_id`` and ``embedding``. The rest of the
library never imports them.
"""
