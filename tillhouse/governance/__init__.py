"""Warehouse-wide governance jobs: the scheduled pipeline and its run log, customer erasure, and documentation."""
