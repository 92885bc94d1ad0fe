"""Prepare text corpora, embeddings and conversations for training language models."""
