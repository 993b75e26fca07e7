"""Readers and writers: sensor files, message folders and stored tables."""
