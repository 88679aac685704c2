"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface; ``queries``
applies them to a folder of tables (``documents``, ``pages``, ``benchmark``,
``labels``) and derives compact, comparable result columns.

* ``language``   - language identification with string kernels.
* ``decontaminate`` - passages of a benchmark found in documents, edits included.
* ``toxicity``   - toxic terms, misspelled ones too, weighed by their context.
* ``lines``      - removal of lines that many documents share.
* ``search``     - exact BM25 top-k search.
* ``neardup``    - groups of near-duplicate documents.
* ``warc``       - deterministic WARC archives and their reader.
* ``packing``    - token sequences of fixed capacity with little padding.
* ``maintext``   - main text of web pages.
* ``quality``    - text quality scores from document statistics.
* ``sharding``   - balanced shards from a consistent-hash ring with bounded loads.
* ``alignment``  - corresponding tokens of two tokenizers.
* ``importance`` - documents drawn by their likeness to a target corpus.

``textcodes``, ``ridge``, ``graph``, ``ranks`` and ``store`` are shared by them.
"""
