"""Readers: typed tables, the call feed and INSERT-statement dumps."""
