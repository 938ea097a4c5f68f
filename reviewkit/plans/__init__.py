"""Runnable queries, batch jobs with a command line, and reference SQL."""
