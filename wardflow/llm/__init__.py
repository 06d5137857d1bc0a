"""Operators that turn crawled pages and raw documents into training data for language models.

- Ingestion and text extraction: `warc`, `html_text`.
- Scoring: `quality`, `language_model`.
- Deduplication: `simhash`, `substring_dedup`, `embedding_dedup`, `fingerprints`.
- Data mixing and tokenization: `mixing`, `bpe`.

`jobs` applies each operator to the tables in an input directory. Nothing else in the library depends on this package.
"""
