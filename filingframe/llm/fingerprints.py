"""Document fingerprints by content-defined chunking.

A gear hash rolls over a text's bytes, and the text is cut where the hash has
certain bits unset. Cuts depend only on the bytes just before them, so text that
moves keeps its chunks. The rule is stricter before a chunk has its normal
length and looser after it, which keeps chunk lengths close together.

A fingerprint is the set of a text's chunks: a digest and a length for each.
Two fingerprints are compared by containment: the share of the shorter one's
chunk lengths that the other one has too.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from filingframe.llm.words import mix, text_sums

#: Bytes of a chunk: at least (but for a text's last one), normally, and at most.
SHORTEST, NORMAL, LONGEST = 12, 32, 128
#: The gear hash must have these bits unset for a cut before and after the normal length.
STRICT, LOOSE = np.uint32(0x3F << 26), np.uint32(0x07 << 26)

#: The hash has 32 bits and moves by one per byte, so it depends on as many bytes.
_WINDOW = 32
_GEAR = mix(np.arange(5001, 5257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).astype(np.uint32)
_BLOCK_BYTES = 1 << 19
_LENGTH_BITS = 8


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash after each byte, by doubling the stretch it covers."""
    hashes, covered = _GEAR[data], 1
    while covered < _WINDOW:
        hashes[covered:] += hashes[:-covered] << np.uint32(covered)
        covered *= 2
    return hashes


def _next(cuts: np.ndarray) -> np.ndarray:
    """For each place the first cut at or after it, or the end."""
    places = np.where(cuts, np.arange(len(cuts)), len(cuts))
    return np.append(np.minimum.accumulate(places[::-1])[::-1], len(cuts))


def _chunk_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Each text's distinct chunks as numbers: a digest above the chunk's length."""
    gap = bytes(_WINDOW)  # so that no text's hashes depend on the text before it
    data = np.frombuffer(gap + b"".join(text + gap for text in texts), dtype=np.uint8)
    hashes = _gear_hashes(data)
    strict, loose = _next(hashes & STRICT == 0), _next(hashes & LOOSE == 0)
    places = np.arange(len(data))
    at = lambda cuts, length: cuts[np.minimum(places + length - 1, len(data))] + 1
    ends = at(strict, SHORTEST)
    ends = np.where(ends <= places + NORMAL, ends, np.minimum(at(loose, NORMAL), places + LONGEST))
    ends = memoryview(ends)  # single numbers are read faster from it than from an array
    sums, inverse = text_sums(data)

    start = _WINDOW
    for text in texts:
        last, cuts = start + len(text), [start]
        while cuts[-1] < last:
            cuts.append(ends[cuts[-1]])
        cuts[-1] = last
        begin, end = np.array(cuts[:-1], dtype=np.int64), np.array(cuts[1:], dtype=np.int64)
        digests = mix((sums[end] - sums[begin]) * inverse[begin])
        yield np.unique(digests << np.uint64(_LENGTH_BITS) | (end - begin).astype(np.uint64))
        start = last + _WINDOW


def fingerprints_of(texts: list[str | None]) -> Iterator[str]:
    """The fingerprint of each text; see :func:`fingerprint`."""
    def written(block: list[bytes]) -> Iterator[str]:
        for chunks in _chunk_sets(block):
            yield base64.b64encode(chunks.tobytes()).decode()

    block, size = [], 0
    for text in texts:
        block.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(block[-1])
        if size > _BLOCK_BYTES:
            yield from written(block)
            block, size = [], 0
    yield from written(block)


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The fingerprint of a text column: its sorted distinct chunks in Base64.

    Equal texts have equal fingerprints. A null or empty text has an empty one.
    """
    return pa.array(fingerprints_of(text.to_pylist()), type=pa.string())


def shared_part(a: str | None, b: str | None) -> float:
    """The containment of two fingerprints; see :func:`containment`."""
    x, y = (np.frombuffer(base64.b64decode(f or ""), dtype=np.uint64) for f in (a, b))
    length = lambda chunks: int((chunks & np.uint64((1 << _LENGTH_BITS) - 1)).sum())
    shorter = min(length(x), length(y))
    return length(np.intersect1d(x, y, assume_unique=True)) / shorter if shorter else float(len(x) == len(y))


@F.arrow_udf(DoubleType())
def containment(a: pa.Array, b: pa.Array) -> pa.Array:
    """How much of the shorter of two texts the other one has too, by fingerprint.

    Each shared chunk counts by its length. Two empty fingerprints are alike (1);
    an empty one and any other are not (0). A null counts as empty.
    """
    return pa.array(map(shared_part, a.to_pylist(), b.to_pylist()), type=pa.float64())
