"""Whole jobs and publishing: writing results, catalog tables, reruns."""
