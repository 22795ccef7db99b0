"""Readers and writers: the match feed, landed files, CSV edge lists, lake tables and databases."""
