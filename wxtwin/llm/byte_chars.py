"""The one-character-per-byte alphabet of byte-level BPE vocabularies."""

from __future__ import annotations


def byte_characters() -> list[str]:
    """A printable character for every byte: itself where Latin-1 has a
    visible one, and the characters from U+0100 on for the others in turn."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


# For str.translate on text decoded as Latin-1, that is, one character a byte.
TO_CHARACTERS = {b: c for b, c in enumerate(byte_characters()) if ord(c) != b}
