"""Batch jobs and reports for the sales warehouse, composed from the operators."""
