"""Spark jobs that turn dumps of web documents into shards, vectors, indexes and models."""

__version__ = "0.1.0"
