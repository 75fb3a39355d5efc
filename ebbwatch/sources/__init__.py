"""Readers for input tables and raw exports, and writers for reports, tables and the run log."""
