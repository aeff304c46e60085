"""Structured Streaming jobs that load data from landing folders.

Reports may arrive years late and must still be processed, so no job sets a watermark. Each job
stores its checkpoint under its target, resumes from it on restart, and produces the same result
regardless of input order or micro-batch boundaries.
"""
