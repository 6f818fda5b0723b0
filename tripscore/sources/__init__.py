"""Readers and writers: typed table loaders, CSV ingestion and tables kept current by changes."""
