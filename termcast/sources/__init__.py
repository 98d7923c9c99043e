"""Readers and writers for tables, scratch storage, CSV deliveries and registry documents."""
