"""Readers, parsers and writers for telemetry tables and archives."""
