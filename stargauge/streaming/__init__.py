"""Structured Streaming jobs for rating files and the at-least-once rating feed.

Output tables are independent of arrival order, batch sizes and restarts. The online factor model
also applies each event exactly once, but its vectors depend on micro-batch boundaries.
"""
