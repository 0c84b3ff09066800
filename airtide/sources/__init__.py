"""Scans, payload readers, web-service connectors and sinks."""
