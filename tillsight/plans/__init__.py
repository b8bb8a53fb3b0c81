"""Query plan helpers that keep joins and windows parallel on skewed data."""
