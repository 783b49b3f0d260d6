"""Readers for the raw tables and the message bus, and writers for the sinks."""
