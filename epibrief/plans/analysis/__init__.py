"""Supplementary analyses: cross-feed comparisons and sketch-based estimates over the full lab feed."""
