"""Readers and writers for the directory, the postal catalogue and the published results."""
