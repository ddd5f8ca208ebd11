"""Tellerlake turns a retail bank's raw feeds into a validated warehouse, reports and models."""
