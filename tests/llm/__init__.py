"""Tests for the corpus operators, mostly against brute-force Python reference implementations."""
