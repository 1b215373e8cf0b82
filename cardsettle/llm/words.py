"""Words of many texts at once, as 64-bit hashes.

Texts arrive as Arrow string columns. Their UTF-8 bytes are scanned in blocks
of about half a megabyte with numpy, so no Python object is made per word. A
word's hash is a polynomial over its bytes modulo 2^64, taken from running
sums; the same sums over word hashes give the hash of any run of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base^0 .. base^(size-1) modulo 2^64; kept for the next block."""
    have = _powers.get(base)
    if have is None or len(have) < size:
        have = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        have[0] = 1
        have = _powers[base] = np.multiply.accumulate(have)
    return have[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def byte_codes(separators: set[int], fold_case: bool) -> np.ndarray:
    """A random code per byte value, 0 for separators; with ``fold_case``
    A-Z get the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[sorted(separators)] = 0
    return codes


#: Words are runs of ASCII letters, digits and non-ASCII characters, compared without case.
FOLDED_WORDS = byte_codes({*range(128)} - {*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"}, True)
#: Words are whatever stands between ASCII white space, unchanged.
SPACED_WORDS = byte_codes({32, *range(9, 14)}, False)


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, byte offsets of its texts) for blocks of whole texts;
    null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of every run ``hashes[start:end]``, equal for equal runs."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power_table(_FACTOR, len(hashes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(hashes) + 1)[starts])


@dataclass
class Words:
    """Words of one block; those of text i are ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def window_starts(self, size: int) -> np.ndarray:
        """Words at which ``size`` words of one text begin."""
        return np.flatnonzero(np.arange(len(self.hashes)) + size <= np.repeat(self.offsets[1:], np.diff(self.offsets)))


def find_words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> Words:
    coded = codes[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = coded != 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    return Words(span_hashes(coded, starts, ends), starts, ends, np.searchsorted(starts, offsets))
