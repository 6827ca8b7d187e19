"""Readers for the delivered files and the stored tables."""
