"""SQL expressions for decoding, truncating and normalizing text."""

PREVIEW_LENGTH = 200


def decode_utf8(binary: str) -> str:
    """Decode bytes as UTF-8 without altering them, returning null for invalid input."""
    return f"try_validate_utf8(string({binary}))"


def preview(text: str) -> str:
    """Truncate text to ``PREVIEW_LENGTH`` characters for logs and reports."""
    return f"left({text}, {PREVIEW_LENGTH})"


def normalize_text(text: str) -> str:
    """Trim and lowercase text, returning null if the result is empty."""
    return f"nullif(lower(trim({text})), '')"
