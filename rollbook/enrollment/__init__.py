"""Compute each county's average daily membership (ADM) from district enrollment sheets."""
