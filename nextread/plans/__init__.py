"""Batch jobs: each reads stored tables, chains operators and writes its results."""
