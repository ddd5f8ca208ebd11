"""Read tokenizer files on the driver. Contents are sent to executors, which need no local copy."""

from __future__ import annotations

import os
from pathlib import Path

MAX_FILE_BYTES = 64 << 20


def read_vocabulary(file: str) -> bytes:
    """Read a local file as bytes, resolving relative paths against ``TOKENIZER_DIR``."""
    path = Path(os.environ.get("TOKENIZER_DIR", "."), file)
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is too large to broadcast; the limit is {MAX_FILE_BYTES} bytes"
        )
    return path.read_bytes()
