"""Retrieval operators: page extraction, chunking, embedding, vector search and answer generation."""
