"""Lazy DataFrame operators for price cleaning, filling and analytics."""
