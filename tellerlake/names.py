"""Names for the internal columns that jobs add to a feed's records."""

# Feeds can contain arbitrary columns. Source columns with this reserved prefix are renamed when stored.
TEMP_PREFIX = "tellerlake_"


def working(purpose: str) -> str:
    return f"{TEMP_PREFIX}{purpose}"
