"""Operators and a cleaning pipeline for text corpora used as training data."""
