"""Readers and writers: input tables, the archive, topics and history tables."""
