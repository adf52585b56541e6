"""Readers for the wiki tables and writers for reports and action tables."""
