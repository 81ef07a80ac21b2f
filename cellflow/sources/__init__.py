"""Readers and writers: line files, text outputs and stored cell tables."""
