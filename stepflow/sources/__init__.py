"""Readers and writers for input tables, the CSV export, scratch tables and published outputs."""
