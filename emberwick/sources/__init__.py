"""Readers and writers for tables, CSV exports, chat files, image folders and recorded feeds."""
