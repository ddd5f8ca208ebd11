"""Data sources and sinks: landing directories, extracts, stored tables and scratch space."""
