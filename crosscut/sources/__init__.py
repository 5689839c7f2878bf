"""Readers and writers for files, directories, databases and in-memory records."""
