"""Readers and writers: the stored tables, raw upload lines and exported point files."""
