"""Byte-level BPE by dynamic programming over prefixes.

The encoding of a piece of text is found without replaying merges.  For every
prefix of the piece exactly one token can be the last of the prefix's encoding:
a token that ends there and is compatible with the last token of the prefix
before it.  An automaton over the bytes of all tokens finds every token that
reaches from a prefix to a longer one; following the stored last tokens
backwards gives the ids.

Two tokens are compatible when merging their joined bytes gives them back.
That is decided by taking them apart in reverse order of merging, along the
boundary, and looking for a merge across it that would have come first.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How texts are split into pieces; merges never cross a piece.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space of which a neighbour or the text's end may change how it is split.
_UNEVEN_SPACE = re.compile(r"\s\s|\A\s|\s\Z")
#: Pieces and words whose ids a worker keeps before it starts afresh.
CACHED_PIECES = 400_000
CACHED_WORDS = 800_000
#: Token pairs whose compatibility it keeps.
CACHED_PAIRS = 500_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _Words(dict):
    """Ids of words with the single space before them, computed when first asked for."""

    def __init__(self, own: Codec) -> None:
        super().__init__()
        self.own = own

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        pieces = self.own.split.findall(" " + word)
        ids = self[word] = tuple(chain.from_iterable(map(self.own.encode_piece, pieces)))
        return ids


class Codec:
    """Encoder and decoder of one vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        to_byte = byte_characters()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = {i: bytes(map(to_byte.get, t)) for t, i in vocab.items() if t not in self.special}
        self.bytes |= {i: t.encode() for t, i in self.special.items()}
        self.spelled = [self.bytes.get(i, b"") for i in range(max(self.bytes) + 1)]
        self.parts: dict[int, tuple[int, int]] = {}
        self.made = dict.fromkeys(self.bytes, -1)
        self.merge_rank: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (vocab[left], vocab[right]), vocab[left + right]
            self.merge_rank[pair] = rank
            if token not in self.parts:
                self.parts[token], self.made[token] = pair, rank
        self.steps: dict[int, int] = {}
        self.accepted = [-1]
        for token, data in self.bytes.items():
            if token in self.parts or len(data) == 1:
                self._add_to_automaton(token, data)
        self.split = regex.compile(PIECES)
        self.split_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.words = _Words(self)
        self.pairs: dict[tuple[int, int], bool] = {}

    def _add_to_automaton(self, token: int, data: bytes) -> None:
        state = 0
        for byte in data:
            key = state << 8 | byte
            if key not in self.steps:
                self.steps[key] = len(self.accepted)
                self.accepted.append(-1)
            state = self.steps[key]
        self.accepted[state] = token

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives the same two tokens."""
        limit = len(self.merge_rank)
        while self.merge_rank.get((left, right), limit) >= limit:
            if self.made[left] > self.made[right]:
                limit, left = self.made[left], self.parts[left][1]
            elif self.made[right] >= 0:
                limit, right = self.made[right] + 1, self.parts[right][0]
            else:
                return True
        return False

    def _compatible_once(self, pair: tuple[int, int]) -> bool:
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        fits = self.pairs[pair] = self.compatible(*pair)
        return fits

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Ids of a piece that the split pattern leaves whole."""
        known = self.pieces.get(piece)
        if known is not None:
            return known
        data = piece.encode()
        n = len(data)
        last, first_byte = [-1] * (n + 1), [0] * (n + 1)
        steps, accepted, pairs = self.steps.get, self.accepted, self.pairs.get
        for start in range(n):
            before, state, end = last[start], 0, start
            while end < n and (state := steps(state << 8 | data[end])) is not None:
                end += 1
                if last[end] < 0 <= (token := accepted[state]):
                    if start:
                        pair = (before, token)
                        fits = pairs(pair)
                        if not (self._compatible_once(pair) if fits is None else fits):
                            continue
                    last[end], first_byte[end] = token, start
        ids, at = [], n
        while at:
            ids.append(last[at])
            at = first_byte[at]
        if len(self.pieces) >= CACHED_PIECES:
            self.pieces.clear()
        found = self.pieces[piece] = tuple(ids[::-1])
        return found

    def _encode_plain(self, text: str) -> Iterator[int]:
        if not text:
            return iter(())
        if _UNEVEN_SPACE.search(text):
            return chain.from_iterable(map(self.encode_piece, self.split.findall(text)))
        first, *others = text.split(" ")
        head = map(self.encode_piece, self.split.findall(first))
        return chain(chain.from_iterable(head), chain.from_iterable(map(self.words.__getitem__, others)))

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; strings of special tokens in it become these tokens."""
        ids, at = [], 0
        for found in self.split_special.finditer(text):
            ids += self._encode_plain(text[at : found.start()])
            ids.append(self.special[found[0]])
            at = found.end()
        ids += self._encode_plain(text[at:] if at else text)
        return ids

    def decode(self, ids: list[int]) -> str:
        """Text of token ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")


_codecs: dict[str, Codec] = {}


def codec(vocabulary: str) -> Codec:
    """The codec of a vocabulary, built once per worker process."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(vocabulary)
    return _codecs[key]


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per row of ``docs``: doc_id and ``ids``, the tokens of the whole text.

    ``vocabulary`` is the text of a byte-level BPE file in JSON.  It travels with
    the tasks, so only the caller needs the file.  Null texts encode like empty
    ones, to no ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in _slices(batches):
            ids, ends = [], [0]
            for text in batch.column("text").to_pylist():
                ids += own.encode(text or "")
                ends.append(len(ids))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(ids, dtype=np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        encode, "doc_id long, ids array<int>"
    )


def decode_ids(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """``tokens`` with ``text``, decoded from ``ids``; null ids decode to an empty text."""
    fields = tokens.schema.fields

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in _slices(batches):
            ends = batch.column("ids").offsets.to_pylist()
            ids = batch.column("ids").values.to_numpy()[ends[0] : ends[-1]].tolist()
            texts = [own.decode(ids[a - ends[0] : b - ends[0]]) for a, b in pairwise(ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return tokens.mapInArrow(decode, f"{schema}, text string")
