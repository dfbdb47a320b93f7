"""Batch jobs that combine operators with stores."""
