"""Operators that prepare text for language-model training.

Quality rules, line and document deduplication, language labels, personal-data
masking, class-based language-model scores, byte-level tokenisation, token
totals and sequence packing, each as a Spark job over a ``documents`` table.
"""
