"""Batch jobs that apply operators to stored tables and are safe to rerun after a failure."""
