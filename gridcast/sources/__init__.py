"""Readers and writers: raw text, stored tables, binary arrays and run artifacts."""
