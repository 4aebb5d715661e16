"""Readers and writers: input tables, CSV, cluster folders and snapshot tables."""
