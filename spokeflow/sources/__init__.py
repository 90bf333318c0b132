"""Readers and writers for tables, CSV folders, the object store and the keyed table."""
