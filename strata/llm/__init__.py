"""Preparation of language-model training data: scans, deduplication, quality,
mixing, chat formatting, archives and tokenisation, each as a Spark job.

Operators take any DataFrame with the columns they name (``doc_id`` and
``text``, mostly), ignore all others, and return their own columns beside the
id, so extra columns of any name do no harm.
"""
