"""Readers for input tables and CSV exports, and writers for result tables."""
