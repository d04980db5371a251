"""Batch jobs that move data between the archive, the topic and the history table."""
