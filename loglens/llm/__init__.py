"""Preparation of language-model training data: operators on documents, conversations and embeddings."""
