"""Readers for the raw tables and the JSON scoring requests."""
