"""Structured Streaming monitors that update results incrementally as rows arrive.

Corrections and reviews can arrive months late and must still count, so no watermarks are used.
Results are independent of arrival order, micro-batch boundaries and restarts.
"""
