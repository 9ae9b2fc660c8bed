"""Readers for landing folders, feed files, source systems and staged tables."""
