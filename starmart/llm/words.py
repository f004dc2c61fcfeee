"""Word splitting shared by the text operators.

Texts are handled as UTF-8 bytes: ``bytes.lower`` changes A-Z only, and bytes
of multi-byte characters never equal an ASCII separator.
"""

from __future__ import annotations

_LETTERS_DIGITS = bytes(
    c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else c + 32 if 0x41 <= c <= 0x5A else 0x20
    for c in range(256)
)


def spaced_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) runs between ASCII white space; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS_DIGITS).split()
