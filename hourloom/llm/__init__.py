"""Preparing text corpora for language-model training: filtering, deduplication,
redaction, search, sharding, counting and packing of documents."""
