"""Incremental jobs. None uses a watermark, so late-arriving data is always processed."""
