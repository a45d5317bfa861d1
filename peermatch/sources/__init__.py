"""Readers for the score input formats: wide rows, raw cells, delimited lines and change feeds."""
