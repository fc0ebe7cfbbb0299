"""Readers and writers: stored tables, exchange topics, landed responses, sinks."""
