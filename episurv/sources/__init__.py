"""Readers for input tables and landed files, and writers that never expose partial output."""
