"""Readers and writers: input tables, vendor fetches, raw folders, CSV, JDBC, storage."""
