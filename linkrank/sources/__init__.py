"""Readers and writers: the link table, graph text files and rank files."""
