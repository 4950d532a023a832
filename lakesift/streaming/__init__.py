"""Structured Streaming jobs that incrementally update output tables as files land in a directory.

Late rows are never dropped, and results are independent of micro-batch boundaries and arrival order.
"""
