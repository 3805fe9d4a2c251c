"""Readers: staged CSV, text datasets, file folders, zone listings, archives and HTTP."""
