"""Readers and writers for the portal's tables and the incident export."""
