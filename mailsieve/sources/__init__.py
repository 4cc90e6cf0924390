"""Readers and writers for tables, mail folders, delimited files and data stores."""
