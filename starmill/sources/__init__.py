"""Readers and writers for source files, delimited text, warehouse tables and databases."""
