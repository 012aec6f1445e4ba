"""TF-IDF weights, and the vectors, indexes and searches that are built on them."""
