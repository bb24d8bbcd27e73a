"""Expressions shared by all jobs, implemented using only built-in Spark functions."""
