"""Best-fit packing of token sequences by linear grouping.

Documents are cut into pieces of at most a sequence's length, and the pieces
are packed into as few sequences as possible:

1. Large pieces are sorted by length and cut into groups of equal size.  Each
   length is rounded up to its group's largest, which leaves a few sizes.
2. A linear program over the ways to fill a sequence with these sizes
   (configurations) says how often to use each; new configurations are found by
   their value at the program's prices until none helps.
3. The pieces themselves take the places of their group, longest first.  The
   smallest place of a configuration stays open, since rounding has left room
   that a piece of another length may fill exactly.
4. All other pieces, above all the small ones, go where they fit best, longest
   first.

All this works on the number of pieces of each length, so the plan has a
bounded size however many documents there are.  It assigns the pieces of one
length by their number among them, which Spark counts in parallel.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.columns import settled
from quire.llm.shards import number
from quire.sources.readers import read_table

VOCABULARY = "byte_bpe_50k.json"
SEQUENCE = 2048
END_ID = 0
#: Pieces longer than a sequence's quarter are large; they are rounded to this many sizes.
LARGE_SHARE = 4
GROUPS = 40
#: Byte-level vocabularies of this kind never merge across the borders of these matches.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# ---------------------------------------------------------------------------
# The plan: which sequence takes how many pieces of which length
# ---------------------------------------------------------------------------


def grouped(counts: dict[int, int], groups: int) -> list[list[tuple[int, int]]]:
    """Lengths, longest first, in groups of equal size; a length may be shared by two groups."""
    size = -(-sum(counts.values()) // groups)
    out: list[list[tuple[int, int]]] = []
    room = 0
    for length, left in sorted(counts.items(), reverse=True):
        while left:
            if not room:
                out.append([])
                room = size
            taken = min(left, room)
            out[-1].append((length, taken))
            left, room = left - taken, room - taken
    return out


def best_configuration(sizes: list[int], prices: np.ndarray, space: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill ``space``, and its value."""
    value = np.zeros(space + 1)
    choice = np.full(space + 1, -1)
    lengths = np.array(sizes)
    for filled in range(min(sizes), space + 1):
        fits = np.flatnonzero(lengths <= filled)
        worth = value[filled - lengths[fits]] + prices[fits]
        best = int(worth.argmax())
        if worth[best] > value[filled - 1]:
            value[filled], choice[filled] = worth[best], fits[best]
        else:
            value[filled] = value[filled - 1]
    found = np.zeros(len(sizes), int)
    at = space
    while at > 0:
        if choice[at] < 0:
            at -= 1
        else:
            found[choice[at]] += 1
            at -= sizes[choice[at]]
    return float(value[space]), found


def configurations(sizes: list[int], wanted: list[int], space: int) -> list[tuple[np.ndarray, int]]:
    """``(pieces of each size, times used)`` so that few sequences hold nearly all wanted pieces.

    Solves the linear program by the simplex method with generated columns and
    rounds its answer down.
    """
    basis = np.diag([space // s for s in sizes]).astype(float)
    for _ in range(40 * len(sizes)):
        used = np.linalg.solve(basis, np.array(wanted, float))
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, new = best_configuration(sizes, prices, space)
        if value <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, new.astype(float))
        limit = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(limit.argmin())] = new
    used = np.floor(np.linalg.solve(basis, np.array(wanted, float)) + 1e-6).astype(int)
    return [(basis[:, i].round().astype(int), int(n)) for i, n in enumerate(used) if n > 0]


class Plan:
    """Sequences as ranges that are filled alike, and the pieces that each range takes.

    ``places`` lists ``(length, first, sequence, each, offset)``: of the pieces
    of a length, those from number ``first`` on go to the sequences from
    ``sequence`` on, ``each`` of them into one, side by side from ``offset``.
    """

    def __init__(self, counts: dict[int, int], space: int = SEQUENCE, groups: int = GROUPS) -> None:
        self.space = space
        self.left = dict(counts)
        self.taken: dict[int, int] = defaultdict(int)
        self.sequences = 0
        self.places: list[tuple[int, int, int, int, int]] = []
        # Ranges of sequences by the room left in them: (first, how many).
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        large = {length: n for length, n in counts.items() if length * LARGE_SHARE > space and length < space}
        if large:
            self.fill_configurations(grouped(large, groups))
        for length in sorted(counts, reverse=True):
            self.best_fit(length)

    def take(self, length: int, many: int, sequence: int, each: int, offset: int) -> None:
        self.places.append((length, self.taken[length], sequence, each, offset))
        self.taken[length] += many
        self.left[length] -= many

    def fill_configurations(self, members: list[list[tuple[int, int]]]) -> None:
        sizes = [group[0][0] for group in members]
        wanted = [sum(n for _, n in group) for group in members]
        for configuration, times in configurations(sizes, wanted, self.space):
            # Ranges of this configuration's sequences that are filled alike so far: first, how many, filled.
            ranges = [(self.sequences, times, 0)]
            self.sequences += times
            fixed = max(1, configuration.sum() - 1)
            for group in np.repeat(np.arange(len(sizes)), configuration)[:fixed].tolist():
                cut = []
                for first, many, filled in ranges:
                    while many and members[group]:
                        length, there = members[group].pop(0)
                        now = min(there, many)
                        if now < there:
                            members[group].insert(0, (length, there - now))
                        self.take(length, now, first, 1, filled)
                        cut.append((first, now, filled + length))
                        first, many = first + now, many - now
                    if many:
                        cut.append((first, many, filled))
                ranges = cut
            for first, many, filled in ranges:
                self.room[self.space - filled].append((first, many))

    def best_fit(self, length: int) -> None:
        """Put all pieces of a length where the least room is left, and the rest into new sequences."""
        for room in range(length, self.space):
            ranges = self.room.pop(room, [])
            while ranges and self.left[length]:
                self.fill(length, room, *ranges.pop())
            if ranges:
                self.room[room] = ranges + self.room.pop(room, [])
            if not self.left[length]:
                return
        while self.left[length]:
            new = max(1, self.left[length] // (self.space // length))
            self.sequences += new
            self.fill(length, self.space, self.sequences - new, new)

    def fill(self, length: int, room: int, first: int, many: int) -> None:
        """Fill a range of sequences alike; what is not needed of it keeps its room."""
        each = min(room // length, self.left[length])
        now = min(many, self.left[length] // each)
        self.take(length, now * each, first, each, self.space - room)
        self.room[room - each * length].append((first, now))
        if now < many:
            self.room[room].append((first + now, many - now))


# ---------------------------------------------------------------------------
# Pieces and their places
# ---------------------------------------------------------------------------


def _symbol_bytes() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes as: printable ones as they are, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> tiktoken.Encoding:
    """Encoder for a byte-level vocabulary in the format of the ``tokenizers`` library.

    It gives the same ids as that library, several times faster.  Names of
    special tokens in a text are ordinary text.
    """
    model = json.loads(vocabulary)
    special = {t["content"] for t in model["added_tokens"]}
    symbols = _symbol_bytes()
    ranks = {bytes(map(symbols.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


def packed_ids(text: str, encoding: tiktoken.Encoding) -> bytes:
    """Token ids of a text as unsigned 32-bit numbers, low byte first."""
    return np.array(encoding.encode_ordinary(text), "<u4").tobytes()


def vocabulary_text(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Content of a vocabulary file; ``folder`` defaults to the environment's ``TOKENIZER_DIR``.

    Only the calling process reads the file: tasks get its content.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def token_pieces(text: Column, vocabulary: str, longest: int = SEQUENCE) -> Column:
    """Array of a text's pieces: ``piece``, ``start``, ``length`` and ``ids``, packed as unsigned 32-bit numbers.

    The text's ids and an end id are cut so that only the first piece may be
    shorter than ``longest``.  A null text counts as empty: its only piece is
    the end id.
    """
    parts = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("ids", pa.binary())])
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = encoder(vocabulary)
        for batch in batches:
            found = []
            for value in batch:
                ids = packed_ids(value.as_py() or "", encoding) + end
                total = len(ids) // 4
                ends = range((total - 1) % longest + 1, total + 1, longest)
                starts = [0, *ends][:-1]
                found.append(
                    [
                        {"piece": i, "start": a, "length": b - a, "ids": ids[4 * a : 4 * b]}
                        for i, (a, b) in enumerate(zip(starts, ends))
                    ]
                )
            yield pa.array(found, pa.list_(parts))

    return F.arrow_udf(cut, "array<struct<piece: int, start: bigint, length: int, ids: binary>>")(text)


def pack(pieces: DataFrame, length: str, key: Column, space: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences of ``space`` tokens as possible.

    ``key`` orders pieces of equal length; rows that tie on it may swap
    places.  ``pieces`` is read several times, so pass stored rows.  Its
    lengths must lie between 1 and ``space``.  Columns named ``sequence_id`` or
    ``offset`` are replaced.
    """
    counts = {r[length]: r["count"] for r in pieces.groupBy(length).count().collect()}  # at most one row per length
    places = np.array(sorted(Plan(counts, space).places) or [(0, 0, 0, 1, 0)], np.int64)
    # A piece's place is the last one that starts at or before it.
    starts = places[:, 0] * 2**50 + places[:, 1]

    def look_up(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for lengths, slots in batches:
            lengths, slots = lengths.to_numpy(zero_copy_only=False), slots.to_numpy(zero_copy_only=False)
            found = places[np.searchsorted(starts, lengths * 2**50 + slots, "right") - 1]
            nth, each = slots - found[:, 1], np.maximum(found[:, 3], 1)
            columns = [pa.array(found[:, 2] + nth // each), pa.array(found[:, 4] + nth % each * lengths)]
            yield pa.StructArray.from_arrays(columns, names=["sequence_id", "offset"])

    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row = F.struct(*(c for c in pieces.columns if c not in ("sequence_id", "offset")))
    rows = pieces.select(row.alias("row"), F.col(length).cast("long").alias("length"), key.alias("key"))
    place = F.arrow_udf(look_up, "sequence_id bigint, offset bigint")(F.col("length"), F.col("slot"))
    return number(rows, "length", F.col("key"), parts).select("row", place.alias("place")).select("row.*", "place.*")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as token pieces packed into sequences.

    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.  A null
    text counts as empty; null and repeated ids are packed like any others.
    """
    pieces = F.inline(token_pieces(F.col("text"), vocabulary_text(tokenizers)))
    docs = read_table(spark, folder, "documents").select("doc_id", pieces)
    found = settled(
        docs.select("doc_id", "piece", "start", F.col("length").cast("long"), F.crc32("ids").alias("ids_crc32")), "pieces"
    )
    return pack(found, "length", F.struct("doc_id", "piece", "ids_crc32"))
