"""Words of a text, shared by the operators on word windows and shingles."""

from __future__ import annotations

#: Lower-cases A-Z and turns every other ASCII character that is neither a
#: letter nor a digit into a space; bytes of other characters stay.
_FOLD = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def fold(text: str | None) -> bytes:
    """The UTF-8 bytes of ``text``, as long as before, with only words and spaces left."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD)


def words(text: str | None) -> list[bytes]:
    """Words as UTF-8 bytes; a null or wordless text has none."""
    return fold(text).split()
