"""Readers and writers: wide counter tables, the testing feed, lookups, CSV and stored tables."""
