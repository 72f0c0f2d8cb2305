"""Readers and writers: feed tables, raw text lines, message topics and output tables."""
