"""Readers and writers: stored tables, extract files and exports."""
