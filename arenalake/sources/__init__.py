"""Readers for the raw tables and writers for the tables the jobs produce."""
