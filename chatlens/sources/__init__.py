"""Readers and writers for tables, corpus files, profiles, models and topics."""
