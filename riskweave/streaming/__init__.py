"""Structured Streaming jobs that incrementally update features, scores and quality metrics.

Each job processes the available files and then stops. When restarted with the same
``output_dir``, it resumes from its checkpoint and processes only new files.
"""
