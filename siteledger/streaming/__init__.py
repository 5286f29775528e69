"""Streaming jobs that incrementally update output tables as requests, reports and exports arrive.

Requests can arrive days late and must still be processed, so no job sets a watermark. Each job's final tables
are independent of input order, micro-batch boundaries and restarts.
"""
