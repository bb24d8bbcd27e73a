"""Batch jobs that build, update and audit the warehouse."""
