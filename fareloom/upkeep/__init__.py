"""Maintenance jobs that keep stored tables up to date as files are added, redelivered or corrected."""
