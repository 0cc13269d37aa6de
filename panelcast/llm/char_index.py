"""Convert between code point and byte offsets in UTF-8 text without decoding it. Runs on executors."""

from typing import NamedTuple, Self

import numpy as np

# Minimum lead byte of a two-, three- and four-byte UTF-8 sequence.
_LEAD_BYTES = np.array([0xC0, 0xE0, 0xF0], np.uint8)


class CharIndex(NamedTuple):
    """Offsets of the multibyte characters in a text. ASCII characters are not indexed.

    `excess[i]` is the byte count minus the code point count of the first `i` multibyte characters. This difference
    is constant until the next one, so converting an offset takes one binary search and one addition.
    """

    at_char: np.ndarray
    at_byte: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> Self:
        """Build the index from valid UTF-8 bytes."""
        byte_offsets = np.flatnonzero(data >= _LEAD_BYTES[0])
        excess = np.append(
            0, np.cumsum(np.searchsorted(_LEAD_BYTES, data[byte_offsets], "right"))
        )
        return cls(byte_offsets - excess[:-1], byte_offsets, excess)

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        """Convert code point offsets to byte offsets."""
        return char_offsets + self.excess[np.searchsorted(self.at_char, char_offsets)]

    def to_chars(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets. Each offset must fall on a character boundary."""
        return byte_offsets - self.excess[np.searchsorted(self.at_byte, byte_offsets)]
