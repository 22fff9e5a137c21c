"""Readers for typed tables, tape files and text matrices."""
