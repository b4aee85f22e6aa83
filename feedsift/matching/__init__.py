"""Similarity joins between contract part numbers (queries) and invoice part numbers (candidates)."""
