"""Byte-level BPE encoding and decoding of whole texts.

A split pattern cuts a text into pre-tokens and each is merged on its own.  The
merge order comes from a rank queue: every rank has a bucket of positions in a
linked list of symbols, a two-level bitmap marks the buckets in use, and its
lowest set bit names the next merge.  Entries whose symbols have changed since
are skipped.  The new pre-tokens of many texts share one queue, so numpy merges
a whole bucket at a time.  A pre-token of n bytes takes about n log n steps, so
even megabytes without a space are no problem.

The vocabulary is read once on Spark's driver and broadcast; its size is fixed
by the tokenizer.  Texts never move between tasks.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.minhash import slices
from pluvio.llm.workers import per_worker
from pluvio.sources.tables import read_table

# Unicode white space; the class \s of Python's own re module has four more characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^%s\p{L}\p{N}]+|[%s]+(?![^%s])|[%s]+" % ((SPACE,) * 4)
)
# No pre-token reaches across the end of such a piece, and pieces repeat often: a
# Latin word before an ASCII character that is no letter, or all up to white space.
PIECE_PATTERN = (
    r" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f]+(?=[\x00-@\[-`{-\x7f]|\Z)| ?[^%s]+|[%s]+(?![^%s])|[%s]+" % ((SPACE,) * 4)
)

REMEMBERED = 250_000
LONGEST_REMEMBERED = 64
# Bytes of text whose new pre-tokens are merged together.
ENCODED_AT_ONCE = 1 << 20
# Tokens decoded at a time; the gather needs some 24 bytes for every byte of their text.
DECODED_AT_ONCE = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of every token of a ``.tiktoken`` file: base64 token, space, rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Merges:
    """The token that two neighbouring tokens merge into, for every such pair of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = {
            (ranks[token[:cut]] << 32) + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.into = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.of_byte = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged tokens, or -1 where the pair does not merge."""
        wanted = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.into[at], -1)


class RankQueue:
    """Positions by merge rank; the lowest rank comes first.

    Bit ``r % 256`` of ``groups[r // 256]`` is set while the bucket of rank ``r``
    has entries, and bit ``g`` of ``top`` while ``groups[g]`` has bits.
    """

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.groups: defaultdict[int, int] = defaultdict(int)
        self.top = 0

    def add(self, at: np.ndarray, ranks: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        borders = np.flatnonzero(np.diff(ranks, prepend=-1, append=-1)).tolist() if len(at) else [0]
        for begin, end in itertools.pairwise(borders):
            rank = int(ranks[begin])
            if rank not in self.buckets:
                self.buckets[rank] = []
                self.groups[rank >> 8] |= 1 << (rank & 255)
                self.top |= 1 << (rank >> 8)
            self.buckets[rank].append(at[begin:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and all its positions in ascending order."""
        group = (self.top & -self.top).bit_length() - 1
        lowest = self.groups[group] & -self.groups[group]
        self.groups[group] ^= lowest
        if not self.groups[group]:
            self.top ^= 1 << group
        rank = (group << 8) + lowest.bit_length() - 1
        return rank, np.unique(np.concatenate(self.buckets.pop(rank)))


def merge(tokens: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pre-tokens, and per pre-token the offset of its first one.

    The pair of least rank always merges first, and of equal pairs the leftmost.

    All pre-tokens lie in one row and share one queue; ``opens`` marks where each
    begins, and no pair reaches across.  A symbol is known by its first byte;
    ``after`` and ``before`` link symbols, and ``wanted`` is the rank of a symbol's
    pair with the next one, or -1.  Queued positions that want another rank by now
    are stale.  All pairs of one rank merge together, unless that would pass over a
    lower rank that one of them brings up; then each pre-token merges only its first.
    """
    starts = np.cumsum([0, *map(len, tokens)])
    size = int(starts[-1])
    ids = np.append(merges.of_byte[np.frombuffer(b"".join(tokens), np.uint8)], -1)
    opens = np.zeros(size + 1, bool)
    opens[starts] = True
    after, before = np.arange(1, size + 2), np.arange(-1, size)
    wanted, alive = np.full(size + 1, -1), np.ones(size, bool)
    wanted[:-1] = np.where(opens[1:], -1, merges(ids[:-1], ids[1:]))
    queue = RankQueue()
    queue.add(np.flatnonzero(wanted >= 0), wanted[wanted >= 0])
    while queue.top:
        rank, at = queue.pop()
        found = at = at[wanted[at] == rank]
        if not len(at):
            continue
        # Of pairs that overlap in a row, as in "aaaa", every other one merges.
        count = np.arange(len(at))
        apart = np.append(True, at[1:] != after[at[:-1]])
        at = at[(count - np.maximum.accumulate(np.where(apart, count, 0))) % 2 == 0]
        while True:
            gone = after[at]
            right, left = after[gone], before[at]
            beside = np.append(False, left[1:] == gone[:-1])
            left = np.where(beside, np.roll(at, 1), left)
            to_left = np.where(opens[at], -1, merges(np.where(beside, rank, ids[left]), np.full(len(at), rank)))
            to_right = np.where(opens[right], -1, merges(np.full(len(at), rank), ids[right]))
            if not (((to_left >= 0) & (to_left < rank)) | ((to_right >= 0) & (to_right < rank))).any():
                break
            first = np.unique(np.searchsorted(starts, at, side="right"), return_index=True)[1]
            if len(first) == len(at):
                break
            at = at[first]
            queue.add(found, np.full(len(found), rank))
        ids[at], after[at], before[right] = rank, right, at
        wanted[gone], alive[gone] = -1, False
        wanted[at] = to_right
        inner = ~opens[at]
        wanted[left[inner]] = to_left[inner]
        changed, ranks = np.concatenate((at, left[inner])), np.concatenate((to_right, to_left[inner]))
        queue.add(changed[ranks >= 0], ranks[ranks >= 0])
    stays = np.append(0, np.cumsum(alive))
    return ids[:-1][alive], stays[starts]


class Encoder:
    """Encodes texts and remembers the ids of short pieces it has seen."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.whole = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.merges = Merges(ranks)
        self.tokens = regex.compile(pattern)
        self.pieces = re.compile(PIECE_PATTERN if pattern == SPLIT_PATTERN else r"(?s).+")
        self.seen: dict[str, bytes] = {}

    def _encoded(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """The packed ids of each piece; all their pre-tokens are merged together."""
        cut = {piece: [t.encode("utf-8") for t in self.tokens.findall(piece)] for piece in pieces}
        packed = {t: self.whole[t] for ts in cut.values() for t in ts if t in self.whole}
        rest = [*{t for ts in cut.values() for t in ts if t not in packed}]
        ids, firsts = merge(rest, self.merges)
        data, ends = ids.astype(np.int32).tobytes(), (firsts * 4).tolist()
        packed.update(zip(rest, (data[a:b] for a, b in itertools.pairwise(ends))))
        return {piece: b"".join([packed[t] for t in ts]) for piece, ts in cut.items()}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        cut = [self.pieces.findall(text) for text in texts]
        fresh = set(itertools.chain.from_iterable(cut)).difference(self.seen)
        self.seen.update(self._encoded(fresh))
        packed = [np.frombuffer(b"".join(map(self.seen.__getitem__, pieces)), np.int32) for pieces in cut]
        for piece in fresh:
            if len(piece) > LONGEST_REMEMBERED:
                del self.seen[piece]
        return packed


class Decoder:
    """Turns token ids back into bytes by one gather over the whole vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)))[:-1]
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        parts = []
        for at in range(0, len(ids), DECODED_AT_ONCE):
            part = ids[at : at + DECODED_AT_ONCE]
            sizes = self.sizes[part]
            ends = np.cumsum(sizes)
            parts.append(self.data[np.arange(ends[-1]) + np.repeat(self.starts[part] - ends + sizes, sizes)].tobytes())
        return b"".join(parts)


def decode_column(ids: Column, ranks_path: str) -> Column:
    """The bytes that an ``array<int>`` column of token ids stands for; null gives none."""
    ranks, key = _broadcast(ranks_path)

    @F.arrow_udf(T.BinaryType())
    def decode(rows: pa.Array) -> pa.Array:
        decoder = per_worker(("decoder", key), lambda: Decoder(ranks.value))
        ids = rows.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(np.concatenate(([0], rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
        return pa.array([decoder.decode(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.binary())

    return decode(ids)


def _broadcast(path: str) -> tuple[Broadcast, str]:
    spark = SparkSession.getActiveSession()
    return spark.sparkContext.broadcast(read_ranks(path)), uuid.uuid4().hex


def default_ranks_path() -> str:
    """The multilingual 50k vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_documents(docs: DataFrame, ranks_path: str | None = None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document with its ``token_ids``; a null text has none.

    The ids are decoded again in place: ``decoded_sha256`` is the digest of the bytes
    they stand for, and ``exact`` tells whether these are the text.  Documents leave the
    Python worker a few at a time, so its memory does not follow the size of the batches
    that Spark hands in.
    """
    ranks, key = _broadcast(ranks_path or default_ranks_path())
    names = [*keep, "token_ids", "decoded_sha256", "exact"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = per_worker(("encoder", key, SPLIT_PATTERN), lambda: Encoder(ranks.value))
        decoder = per_worker(("decoder", key), lambda: Decoder(ranks.value))
        for batch in batches:
            at = 0
            for part in slices(batch.column(len(keep)), ENCODED_AT_ONCE):
                texts = [text or "" for text in part.to_pylist()]
                found = encoder.encode(texts)
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*found, np.empty(0, np.int32)])))
                kept = [batch.column(i).slice(at, len(part)) for i in range(len(keep))]
                digests, exact = [], []
                for text, own in zip(texts, found):
                    decoded = decoder.decode(own)
                    digests.append(hashlib.sha256(decoded).digest())
                    exact.append(decoded == text.encode("utf-8"))
                yield pa.RecordBatch.from_arrays([*kept, ids, pa.array(digests, pa.binary()), pa.array(exact)], names)
                at += len(part)

    schema = T.StructType([docs.schema[c] for c in keep]).add("token_ids", T.ArrayType(T.IntegerType()))
    schema = schema.add("decoded_sha256", T.BinaryType()).add("exact", T.BooleanType())
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(encode, schema)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    encoded = encoded_documents(read_table(spark, data_dir, "documents"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.lower(F.hex("decoded_sha256")).alias("decoded_sha256"),
    )
