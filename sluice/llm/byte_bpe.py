"""Byte-level BPE: texts to token ids and back.

A text is split by ``SPLIT``; each piece that is not a token itself starts as single bytes, and its leftmost pair of
lowest rank is merged until no pair has a rank. Pieces are merged together: those of similar length fill a padded
matrix, and every round merges one pair in each of its rows. Workers remember the pieces they have met.
Token ids are stored as consecutive little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.batches import map_batches, slices
from sluice.llm.int_table import IntTable

#: The split pattern that belongs to the rank files.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longer pieces (in bytes) are merged one by one with a heap, so that a text without spaces costs n log n.
LONGEST_ROW = 256
CELLS = 1 << 20
REMEMBERED = 400_000
NO_PAIR = np.iinfo(np.int32).max
EMPTY_ID = -1


@lru_cache(1)
def splitter() -> Callable[[str], list[str]]:
    """``findall`` of ``SPLIT`` with tiktoken's letters and numbers.

    The ``regex`` module may know a newer Unicode version, whose additional letters tiktoken does not treat as
    such. Only texts that hold one of those characters use the slower pattern that leaves them out.
    """
    single = {bytes([i]): i for i in range(256)}
    newer = {}
    for kind in "LN":
        held = regex.compile(rf"\p{{{kind}}}")
        unsure = "".join(c for c in map(chr, range(128, 0x110000))
                         if unicodedata.category(c) not in ("Cs", "Co") and unicodedata.category(c)[0] != kind
                         and held.match(c))
        probe = tiktoken.Encoding(kind, pat_str=rf"\p{{{kind}}}", mergeable_ranks=single, special_tokens={})
        known = set(bytes(probe.encode_ordinary(unsure)).decode())
        newer[kind] = "".join(c for c in unsure if c not in known)
    plain = regex.compile(SPLIT)
    if not any(newer.values()):
        return plain.findall
    careful = SPLIT.replace(r"[^\s\p{L}\p{N}]", r"(?:[^\s\p{L}\p{N}]|[NEWER])")
    for kind, chars in newer.items():
        careful = careful.replace(rf" ?\p{{{kind}}}+", rf" ?(?:(?![{chars or 'a&&b'}])\p{{{kind}}})+")
    both = "".join(newer.values())
    careful = regex.compile(careful.replace("NEWER", both))
    odd = np.zeros(0x110000, bool)
    odd[[ord(c) for c in both]] = True
    holds_odd = lambda text: not text.isascii() and odd[np.frombuffer(text.encode("utf-32-le"), "<u4")].any()
    return lambda text: (careful if holds_odd(text) else plain).findall(text)


class Bpe:
    """The ranks of a ``.tiktoken`` file, given as its bytes."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                left, right = self.ranks.get(token[:i]), self.ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = IntTable(np.fromiter(pairs, np.int64), np.fromiter(pairs.values(), np.int32), NO_PAIR)
        self.pair_ranks = pairs
        self.met: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        split = [splitter()(text) for text in texts]
        if len(self.met) > REMEMBERED:
            self.met.clear()
        new = [piece for piece in set().union(*split) if piece not in self.met]
        self.met.update(zip(new, self._encode_pieces([piece.encode() for piece in new]), strict=True))
        return [b"".join(map(self.met.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        out = [b""] * len(pieces)
        rest = []
        for i, piece in enumerate(pieces):
            rank = self.ranks.get(piece)
            if rank is not None:
                out[i] = rank.to_bytes(4, "little")
            elif len(piece) > LONGEST_ROW:
                out[i] = self._merge_long(piece)
            else:
                rest.append(i)
        rest.sort(key=lambda i: len(pieces[i]))
        start = 0
        while start < len(rest):
            end = start + 1
            shortest = len(pieces[rest[start]])
            while end < len(rest) and len(pieces[rest[end]]) <= shortest * 5 // 4 and \
                    (end - start) * len(pieces[rest[end]]) < CELLS:
                end += 1
            rows = rest[start:end]
            for i, ids in zip(rows, self._merge_rows([pieces[i] for i in rows]), strict=True):
                out[i] = ids
            start = end
        return out

    def _merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        """Merges all pieces at once, a pair in each row and round; finished rows leave the matrix."""
        width = max(map(len, pieces))
        raw = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8)
        ids = self.of_byte[raw.reshape(len(pieces), width)]
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        columns = np.arange(width)
        ids[columns >= length[:, None]] = EMPTY_ID
        ranks = self._rank(ids[:, :-1], ids[:, 1:])
        out, place = [b""] * len(pieces), np.arange(len(pieces))
        while len(place):
            rows = np.arange(len(place))
            at = ranks.argmin(axis=1)  # the first of equal ranks
            best = ranks[rows, at]
            done = best == NO_PAIR
            if done.any():
                for i, row, n in zip(place[done], ids[done].astype("<u4"), length[done], strict=True):
                    out[i] = row[:n].tobytes()
                on = ~done
                place, ids, ranks, length, at, best = place[on], ids[on], ranks[on], length[on], at[on], best[on]
                if not len(place):
                    break
                rows = np.arange(len(place))
            length -= 1
            width = int(length.max())
            ids[rows, at] = best
            ids = np.take_along_axis(ids, _without(width, at + 1, ids.shape[1]), 1)
            ids[np.arange(width) >= length[:, None]] = EMPTY_ID
            if width == 1:
                ranks = np.full((len(place), 1), NO_PAIR, np.int32)
                continue
            ranks = np.take_along_axis(ranks, _without(width - 1, at, ranks.shape[1]), 1)
            for left in (at - 1, at):
                there = np.flatnonzero((left >= 0) & (left < width - 1))
                ranks[there, left[there]] = self._rank(ids[there, left[there]], ids[there, left[there] + 1])
            ranks[np.arange(width - 1) >= length[:, None] - 1] = NO_PAIR
        return out

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        both = (left >= 0) & (right >= 0)
        return np.where(both, self.pairs.get(np.where(both, left.astype(np.int64) << 32 | right, 0)), NO_PAIR)

    def _merge_long(self, piece: bytes) -> bytes:
        ids = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        rank_at = lambda i: self.pair_ranks.get(ids[i] << 32 | ids[after[i]]) if after[i] < len(ids) else None
        heap = [(rank, i) for i in range(len(ids)) if (rank := rank_at(i)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if ids[i] < 0 or rank_at(i) != rank:
                continue  # one side was merged meanwhile
            gone = after[i]
            ids[i], ids[gone], after[i] = rank, EMPTY_ID, after[gone]
            if after[i] < len(ids):
                before[after[i]] = i
            for j in (before[i], i):
                if j >= 0 and (new := rank_at(j)) is not None:
                    heapq.heappush(heap, (new, j))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()


def _without(width: int, gone: np.ndarray, held: int) -> np.ndarray:
    """Column numbers 0 to ``width`` that skip column ``gone`` of each row."""
    columns = np.arange(width)
    return np.minimum(columns + (columns >= gone[:, None]), held - 1)


@lru_cache(2)
def _bpe(rank_file: bytes) -> Bpe:
    return Bpe(rank_file)


def _replaced(batch: pa.RecordBatch, column: str, name: str, values: pa.Array) -> pa.RecordBatch:
    """The batch without ``column``, with ``values`` as its last column ``name``."""
    kept = [i for i, n in enumerate(batch.schema.names) if n != column]
    return pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + [values],
                                      names=[batch.schema.names[i] for i in kept] + [name])


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` (packed) of each row; null and empty texts give no ids.

    ``rank_file`` is read where this is called and sent to the workers; it is a vocabulary, so its size is bounded.
    """
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks.value)
        for batch in slices(batches, "text", 2_000_000):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            yield _replaced(batch, "text", "token_ids", pa.array(bpe.encode(texts), pa.binary()))

    rows = docs.select("doc_id", "text")
    return map_batches(rows, work, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, token_ids binary")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with the bytes that its ``token_ids`` stand for in place of them, as ``decoded``.

    The bytes of whole texts are their UTF-8 form; null ids give null.
    """
    with open(rank_file, "rb") as f:
        ranks = encoded.sparkSession.sparkContext.broadcast(f.read())

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks.value)
        for batch in slices(batches, "token_ids"):
            found = [ids if ids is None else bpe.decode(ids) for ids in batch.column("token_ids").to_pylist()]
            yield _replaced(batch, "token_ids", "decoded", pa.array(found, pa.binary()))

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "token_ids")
    return map_batches(encoded, work, f"{kept}, decoded binary")


def round_trip_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its packed ids and of the bytes they decode to.

    Two corpora were tokenised alike if these agree, and a text survived if its own digest equals the decoded one.
    """
    counted = encode(docs, rank_file).select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                                             F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    return (decode(counted, rank_file)
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")))
