"""Readers and writers: stored tables, delimited rating files, topics, pages and sinks."""
