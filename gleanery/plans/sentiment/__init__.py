"""Labelled tweets: counts, samples, top terms and a sentiment classifier."""
