"""Preparing text corpora for language-model training: filtering, de-duplication,
mixing, packing and sharding of document tables, written as Spark jobs."""
