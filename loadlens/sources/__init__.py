"""Readers and writers: declared-schema table scans, payload parsing, versioned sinks."""
