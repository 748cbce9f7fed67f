"""Readers and writers for tables, vocabularies and models on any Hadoop-compatible file system."""
