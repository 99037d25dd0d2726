"""Ranking algorithms and the jobs and analyses built on them."""
