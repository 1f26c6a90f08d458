"""Readers and writers: tables, CSV datasets, the landing zone and the document stores."""
