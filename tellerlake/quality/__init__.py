"""Data quality reports on source feeds and pipeline outcomes."""
