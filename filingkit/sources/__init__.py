"""Readers of the stored tables, feed documents, archives and mirror folders."""
