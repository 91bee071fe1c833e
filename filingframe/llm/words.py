"""Hashes of words and word runs, computed for many texts at once in numpy.

A word is a run of bytes other than ASCII white space, or of letters and digits
only, as the caller chooses. A-Z count as a-z. Texts become one byte array per batch, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(_WHITE_SPACE)] = False


#: Word bytes for :func:`word_hashes`: all but white space, or letters and digits only.
ANY_TEXT = _IS_WORD
LETTERS = _IS_WORD.copy()
LETTERS[:128] = [chr(i).isalnum() for i in range(128)]

_POWERS: dict[tuple[int, int], np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    if (base, count) not in _POWERS:
        powers = np.cumprod(np.full(count, base, dtype=np.uint64))
        if count > 2 * _BLOCK:
            return powers
        _POWERS[base, count] = powers
    return _POWERS[base, count]


def text_blocks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """Lower-cased UTF-8 texts in lists of about half a megabyte; a longer text stands alone."""
    block, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        if block and size + len(data) > _BLOCK:
            yield block
            block, size = [], 0
        block.append(data)
        size += len(data) + 1
    if block:
        yield block


def text_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any stretch of ``data`` follows.

    The stretch from ``i`` to ``j`` has the hash ``(sums[j] - sums[i]) * inverse[i]``,
    wherever it stands.
    """
    room = -(-(len(data) + 1) // _BLOCK) * _BLOCK
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * _powers(_BASE, room)[: len(data)], out=sums[1:])
    return sums, _powers(_INVERSE, room)


def word_hashes(block: list[bytes], kind: np.ndarray = ANY_TEXT) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text of a block.

    Returns the 64-bit hashes of all words in order, and each text's offsets in
    them: text ``i`` owns ``hashes[offsets[i]:offsets[i + 1]]``.
    """
    data = np.frombuffer(b" " + b" ".join(block) + b" ", dtype=np.uint8)
    inside = kind[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(text) + 1 for text in block])
    offsets = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    room = -(-len(data) // _BLOCK) * _BLOCK
    sums = _VALUES[data]
    sums *= _powers(_BASE, room)[: len(data)]
    np.cumsum(sums, out=sums)
    words = sums[ends] - sums[starts]
    words *= _powers(_INVERSE, room)[starts]
    return mix(words), offsets


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of ``size`` words inside each text.

    A text with fewer words is one shingle of all its words, and one without
    words has none. Returns the hashes and each text's offsets in them.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(runs)])
    total = np.zeros(len(words), dtype=np.uint64)
    for i in range(size):
        total[: len(words) - i] += words[i:] * np.uint64(pow(_BASE, i + 1, 1 << 64))
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        own = words[offsets[text] : offsets[text + 1]]
        total[offsets[text]] = sum(int(w) * pow(_BASE, 2 * size + i, 1 << 64) for i, w in enumerate(own)) % (1 << 64)
    keep = np.repeat(offsets[:-1], runs) + np.arange(out_offsets[-1]) - np.repeat(out_offsets[:-1], runs)
    return mix(total[keep]), out_offsets
