"""Readers and writers: report tables, report XML, the dataset store."""
