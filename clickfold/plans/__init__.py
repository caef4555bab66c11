"""Pipelines and the jobs that run them over a folder of stored tables."""
