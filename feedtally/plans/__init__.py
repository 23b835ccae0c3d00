"""Batch jobs: table reports and path-to-path jobs."""
