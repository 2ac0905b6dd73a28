"""Readers: record tables, corrections and raw dump lines."""
