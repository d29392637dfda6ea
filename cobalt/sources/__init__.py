"""Readers and writers: declared schemas, table and pattern reads, CSV in and out, object-store settings."""
