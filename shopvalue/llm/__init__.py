"""Preparing text corpora for language-model training.

Each module holds one operator on Spark DataFrames of documents (``doc_id``,
``text``, any further columns), embeddings or conversations, and the job that applies it to a stored table:

* ``sharding`` – even shards by extendible hashing
* ``line_dedup`` – drop lines that other documents hold already
* ``token_files`` – token ids in Simple-8b coded files
* ``quality`` – quality rules, with repetition found by suffix arrays
* ``decontaminate`` – find copies of benchmark items
* ``simhash`` – near-duplicate groups by fingerprint distance
* ``substring_dedup`` – drop passages that other documents hold already
* ``pii`` – personal data by patterns and a trained tagger
* ``packing`` – fixed-length training sequences
* ``warc`` – legacy web archives to WARC
* ``whitening`` – main components of embeddings at equal variance
* ``neighbours`` – nearest vectors by small-world graphs
* ``conversations`` – repair turns that are missing, repeated or out of order

``words``, ``components``, ``encoding``, ``vectors`` and ``shared`` hold what they
share; ``small_world``, ``edit_paths``, ``suffixes`` and ``tagger`` one operator's core each.
"""
