"""Topic classifiers, a ranker and evaluation utilities."""
