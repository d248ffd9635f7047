"""Readers and writers for the impression logs, text corpus, class files and job outputs."""
