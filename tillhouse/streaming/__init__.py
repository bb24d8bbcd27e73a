"""Structured Streaming jobs that incrementally update warehouse tables as raw rows arrive.

Rows may arrive months late and must still be counted, so no job sets a watermark. Per-key state is stored in warehouse
tables rather than in executor memory. Results are independent of arrival order, micro-batch boundaries and
restarts.
"""
