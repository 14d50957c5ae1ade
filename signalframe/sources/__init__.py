"""Readers and writers for input tables, JSON payloads, CSV files and the tables that jobs persist."""
