"""Readers and writers: the stored tables, raw CSV lines and files, and table sinks."""
