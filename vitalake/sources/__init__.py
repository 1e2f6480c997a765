"""Readers and writers: raw tables, the knowledge-base folder and the warehouse tables."""
