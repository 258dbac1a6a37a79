"""Word splitting on UTF-8 bytes, shared by the Arrow-based operators."""

from __future__ import annotations

import pyarrow as pa

# A-Z to a-z; every other byte stays as it is.
LOWER_ASCII = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The strings of an Arrow column as UTF-8 bytes; null becomes empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def ascii_words(text: bytes) -> list[bytes]:
    """Lower-case A-Z and split at spaces, tabs and line ends (0x20, 0x09 to 0x0D)."""
    return text.translate(LOWER_ASCII).split()
