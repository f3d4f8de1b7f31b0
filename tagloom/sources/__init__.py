"""Readers and writers for input tables, CSV feeds and sheets, and the stored tables that the jobs maintain."""
