"""Readers for the raw tables and the landing folder."""
