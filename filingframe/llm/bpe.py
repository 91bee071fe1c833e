"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary comes from a tokenizer file in the ``tokenizers`` JSON format.
A text is cut at added tokens and then into pieces by the split pattern. The
symbols of a piece form a doubly linked list. A priority queue holds the merges
of neighbours by rank, and entries whose symbols have changed since are skipped.
Decoding concatenates the vocabulary's byte strings.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: The published split pattern of byte-level BPE vocabularies.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_CACHED_PIECES = 1 << 19
#: All characters that count as white space.
_SPACES = [c for c in map(chr, range(0x3001)) if regex.match(r"\s", c)]


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes texts to token ids and back."""

    def __init__(self, definition: dict):
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        vocabulary = definition["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in definition.get("added_tokens", [])}
        strings = {i: as_bytes(token) for token, i in vocabulary.items() if token not in self.added}
        ids = {string: i for i, string in strings.items()}
        strings |= {i: token.encode() for token, i in self.added.items()}
        self.strings = pa.array([strings.get(i, b"") for i in range(max(strings) + 1)], type=pa.binary())
        self.byte_ids = [ids[bytes([b])] for b in range(256)]
        self.merges = {}
        for rank, merge in enumerate(definition["model"]["merges"]):
            left, right = map(as_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            self.merges[ids[left], ids[right]] = rank << 21 | ids[left + right]
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.added_pattern = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self.pieces = _Cache(lambda piece: np.array(self.encode_piece(piece), dtype=np.int32).tobytes())
        self.words = _Cache(lambda word: self._chunk_ids(f" {word}"))

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def encode_piece(self, piece: str) -> list[int]:
        """Merge the piece's symbols; a queue entry is a merge's number and the left symbol's place."""
        merges = self.merges
        symbols = [self.byte_ids[b] for b in piece.encode("utf-8")]
        queue = [merges[pair] << 32 | at for at, pair in enumerate(zip(symbols, symbols[1:], strict=False))
                 if pair in merges]
        if not queue:
            return symbols
        heapq.heapify(queue)
        count = len(symbols)
        before, after = list(range(-1, count)), list(range(1, count + 1))
        symbols.append(-1)  # the end of the list, which merges with nothing
        while queue:
            entry = heapq.heappop(queue)
            merge, left = entry >> 32, entry & 0xFFFFFFFF
            right = after[left]
            if merges.get((symbols[left], symbols[right])) != merge:
                continue
            merged = symbols[left] = merge & 0x1FFFFF
            symbols[right] = -1
            follower = after[left] = after[right]
            before[follower] = left
            previous = before[left]
            if previous >= 0 and (pair := (symbols[previous], merged)) in merges:
                heapq.heappush(queue, merges[pair] << 32 | previous)
            if (pair := (merged, symbols[follower])) in merges:
                heapq.heappush(queue, merges[pair] << 32 | left)
        return [s for s in symbols if s >= 0]

    def _chunk_ids(self, chunk: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(chunk)))

    def _plain_ids(self, text: str) -> bytes:
        """Encode text without added tokens.

        A space before a visible character always starts a piece, so the text is
        cut there and equal chunks are encoded once.
        """
        first, *words = text.split(" ")
        if any(f" {space}" in text for space in _SPACES) or text.endswith(" "):
            return self._chunk_ids(text)
        return self._chunk_ids(first) + b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str) -> np.ndarray:
        out, start = [], 0
        for token in self.added_pattern.finditer(text):
            out += [self._plain_ids(text[start : token.start()]), np.int32(self.added[token[0]]).tobytes()]
            start = token.end()
        out.append(self._plain_ids(text[start:]))
        return np.frombuffer(b"".join(out), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        if not len(ids):
            return ""
        return self.strings.take(pa.array(ids)).buffers()[2].to_pybytes().decode("utf-8", "replace")


class _Cache(dict):
    """Computes a missing value from its key and forgets all when full."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> bytes:
        if len(self) >= _CACHED_PIECES:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def encode_and_decode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add each text's token ids and the text decoded from them.

    Returns all columns of ``documents`` and then ``token_ids`` (array of int)
    and ``decoded`` (string); columns of those names are replaced. A null or
    empty text has no tokens and decodes to an empty text.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in documents.columns if c not in ("token_ids", "decoded")]
    rows = documents.select(*[f"`{c}`" for c in kept])
    text_at = kept.index("text")
    schema = StructType([*rows.schema.fields, StructField("token_ids", ArrayType(IntegerType(), False)),
                         StructField("decoded", StringType())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(json.loads(definition.value))
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                ids = [codec.encode(text or "") for text in part.column(text_at).to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                decoded = pa.array([codec.decode(i) for i in ids], type=pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, tokens, decoded], names=schema.names)

    return rows.mapInArrow(convert, schema)
