"""Readers and writers: archives, CSV exports, snapshots and stored tables."""
