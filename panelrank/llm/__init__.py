"""Operators that prepare text for training language models: identification, de-duplication, scans,
formatting, counting and packing. Nothing outside this subpackage depends on it."""
