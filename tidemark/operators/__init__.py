"""Reusable distributed building blocks: window counts, top-N, neighbours in a
sequence, distinct counting and one-to-one matching."""
