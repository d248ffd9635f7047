"""Continuously or incrementally maintained tables over arriving daily impression folders."""
