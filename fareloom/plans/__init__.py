"""Batch jobs that transform raw trip files into prepared trips and reports."""
