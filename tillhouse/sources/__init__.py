"""Readers and writers for external systems: landing zone files, document collections and message topics."""
