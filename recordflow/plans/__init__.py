"""Batch jobs and analyses built on the classifier."""
