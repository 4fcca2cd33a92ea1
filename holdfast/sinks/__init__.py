"""Sinks for publishing the extracts: output files, the data dictionary and atomic releases."""
