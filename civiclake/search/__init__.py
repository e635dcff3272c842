"""Retrieval: documents, chunking, indexing, hybrid search and evaluation."""
