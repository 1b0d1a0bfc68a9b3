"""Readers and writers: incident files, stage tables, the serving table, store cells, topics."""
