"""Readers, writers and job working directories."""
