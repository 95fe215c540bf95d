"""Readers and writers for listings, downloads, files, archives, station CSV and stored tables."""
