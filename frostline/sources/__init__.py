"""Readers and writers: the archive's tables, the station catalog, observation lines, report files."""
