"""Readers: lake tables, report records and the decoded event log."""
