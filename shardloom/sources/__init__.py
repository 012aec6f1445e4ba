"""Readers and writers for text file directories, tar shards and Parquet tables."""
