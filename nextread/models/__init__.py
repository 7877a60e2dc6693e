"""Trainable models: the encoder, rankers, PCA and clustering."""
