"""Words of Arrow text columns as flat numpy arrays.

Works on the bytes of a whole slice of rows at once, so that finding, lower-casing
and hashing words costs a few array operations instead of a Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Rows are handled in slices of about this many bytes of text; one longer text makes a slice of its own.
SLICE_BYTES = 2 << 20
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
FOLDED = np.zeros(256, np.uint8)
FOLDED[0x30:0x3A] = range(0x30, 0x3A)
FOLDED[0x61:0x7B] = range(0x61, 0x7B)
FOLDED[0x41:0x5B] = range(0x61, 0x7B)
FOLDED[0x80:] = range(0x80, 0x100)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, in place where possible."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F | 1)
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Words:
    """``first[d]:first[d + 1]`` are the words of text ``d``; starts and ends are offsets into ``folded``."""

    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def text(self, a: int, b: int) -> str:
        """Words ``a`` to ``b`` (exclusive), joined by one space."""
        return " ".join(self.folded[s:e].tobytes().decode() for s, e in zip(self.starts[a:b], self.ends[a:b], strict=True))

    def ends_of_text(self) -> np.ndarray:
        """For each word, the number of the first word after its text."""
        return np.repeat(self.first[1:], np.diff(self.first))


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``SLICE_BYTES`` of text, or of one row."""
    sizes = np.frombuffer(texts.buffers()[1], np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    at = sizes[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, "right")) - 1)
        yield row, min(stop, len(texts))
        row = stop


def words_of(texts: pa.Array, table: np.ndarray = FOLDED) -> Words:
    """Words of a slice of texts; null texts must have been filled.

    ``table`` says what each byte counts as; those that count as 0 part words.
    """
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    at = at - at[0]
    folded = table[raw]
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = folded > 0
    starts, ends = np.flatnonzero(np.diff(inside) == 1), np.flatnonzero(np.diff(inside) == -1)
    cuts = at[1:-1]  # texts lie end to end, so a word may run over their border
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(raw))])
    cuts = cuts[(inside[cuts] > 0) & (inside[cuts + 1] > 0)]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    powers = np.full(len(raw) + 1, BASE, np.uint64)
    powers[:1] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(folded * powers[:-1], out=sums[1:])
    back = np.full(len(raw) + 1, _INVERSE, np.uint64)
    back[:1] = 1
    np.multiply.accumulate(back, out=back)
    return Words(folded, starts, ends, np.searchsorted(starts, at), mixed((sums[ends] - sums[starts]) * back[starts]))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each word on; shorter by ``n - 1``."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for j in range(n):
        out *= BASE
        out += hashes[j:j + count]
    return mixed(out)


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbours; shorter by ``width - 1``."""
    out = values[:max(0, len(values) - width + 1)].copy()
    for j in range(1, width):
        np.minimum(out, values[j:j + len(out)], out=out)
    return out
