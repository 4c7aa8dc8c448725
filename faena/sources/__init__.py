"""Reads of the exported tables and of published reports."""
