"""Tests for the corpus operators. All texts, names, numbers and insults in them are synthetic test data."""
