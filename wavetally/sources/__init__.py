"""Readers and writers for tables, databases, saved reports, text files and workbooks."""
