"""Readers and writers: folders, databases, stored tables, scene files and web services."""
