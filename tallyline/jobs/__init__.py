"""Restartable batch jobs that bring stored tables up to date."""
