"""Readers and writers: explicit schemas, table storage, and decoders for HTML, CSV and JSON text."""
