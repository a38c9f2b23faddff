"""Operators that turn crawled pages and raw documents into training data for language models.

* ``web``: conversion of legacy crawl archives to WARC, and main text extraction.
* ``filters``: language identification, quality filtering and domain mixing.
* ``dedup``: detection of near-duplicate texts and embeddings, and of repeated passages.
* ``tokens``: tokenisation, with ids packed into sequences or written as compressed files.

The rest of the library does not depend on this package.
"""
