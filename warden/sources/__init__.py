"""Readers and writers of the audit's tables."""
