"""Subword encoding with a SentencePiece BPE vocabulary, through a table of last tokens.

The encoding of every prefix of a text ends in one token that is the same
whatever follows.  A dictionary automaton gives the candidates for each
position, and a candidate is right if it may stand after the last token of the
prefix before it.  That table is filled from left to right in one pass; the
tokens are then read off backwards.

Whether one token may stand after another depends on the merges that built
both: they may not if some merge across their border would have come first.

No token holds a space after another character, so texts are encoded in pieces
of at most one word, and frequent pieces are remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.readers import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Pieces that a worker remembers, and half of the token pairs.
REMEMBERED = 400_000
_PIECE = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
_MARKS = ".,;:!?&$%*#|"
_NEVER = float("inf")


class _Memory(dict):
    """Packed ids by piece; a new piece is encoded, and kept if it is short and there is room."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        found = self.encode(text)
        # Frequent pieces turn up early, so those first seen are the ones to keep.
        if len(text) <= 40 and len(self) < REMEMBERED:
            self[text] = found
        return found


class Codec:
    """Encoder and decoder for one SentencePiece model with byte fallback."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = self.library.get_piece_size()
        plain = [i for i in range(self.size) if not (self.library.is_control(i) or self.library.is_byte(i) or self.library.is_unknown(i))]
        self.text = {i: self.library.id_to_piece(i) for i in plain}
        self.ids = {t: i for i, t in self.text.items()}
        # Merges run from the highest score down; single characters are there from the start.
        self.rank = {t: -self.library.get_score(i) for t, i in self.ids.items() if len(t) > 1 and t.strip(SPACE)}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end = self.library.eos_id()
        self.longest_gap = max((len(t) for t in self.ids if not t.strip(SPACE)), default=1)
        self.automaton = ahocorasick.Automaton()
        self.lengths = {i: len(t) for t, i in self.ids.items()}
        self.characters = {t: i for t, i in self.ids.items() if len(t) == 1}
        for t, i in self.ids.items():
            if self.parts(t):
                self.automaton.add_word(t, (i, len(t)))
        self.automaton.make_automaton()
        self.pairs: dict[int, bool] = {}
        # Pairs of characters that some token holds side by side.
        self.adjacent = {a + b for t in self.ids for a, b in zip(t, t[1:])}
        self.known = _Memory(self.piece)

    @lru_cache(maxsize=None)
    def parts(self, token: str) -> tuple[str, str] | None:
        """The two tokens whose merge gives ``token``; none if its characters never merge into it."""
        now = list(token)
        if token not in self.rank:
            return None
        while len(now) > 2:
            rank, i = min((self.rank.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(now, now[1:])))
            if rank == _NEVER:
                return None
            now[i : i + 2] = [now[i] + now[i + 1]]
        return now[0], now[1]

    @lru_cache(maxsize=None)
    def border(self, token: str, side: int) -> list[tuple[str, float, float]]:
        """Tokens that stood at one side of ``token`` while it was built, each with its first and last rank."""
        out, until = [], _NEVER
        while True:
            born = self.rank.get(token, -1.0) if len(token) > 1 else -1.0
            out.append((token, born, until))
            if len(token) == 1:
                return out
            until, token = born, self.parts(token)[side]

    def fits(self, left: int, right: int) -> bool:
        """Whether the tokens stay apart when their texts are encoded together."""
        for a, a_born, a_gone in self.border(self.text[left], 1):
            for b, b_born, b_gone in self.border(self.text[right], 0):
                merge = self.rank.get(a + b)
                # Of equal merges the left one runs first.
                if merge is not None and (at := max(merge, a_born, b_born)) < a_gone and at <= b_gone:
                    return False
        return True

    def tokens(self, text: str) -> list[int]:
        """Ids of a text without repeated spaces.

        The table holds the prefixes that end in a token of two characters or
        more.  All others end in their last character, which needs no entry.
        """
        last: list[int | None] = [None] * (len(text) + 1)
        pairs, alone, size = self.pairs, self.characters.get, self.size
        for end, (token, length) in self.automaton.iter(text):
            if last[end + 1] is None:
                start = end + 1 - length
                if start:
                    before = last[start]
                    if before is None:
                        before = alone(text[start - 1])
                    if before is not None:  # a character outside the vocabulary never merges
                        pair = before * size + token
                        good = pairs.get(pair)
                        if good is None:
                            if len(pairs) >= 2 * REMEMBERED:
                                pairs.clear()
                            good = pairs[pair] = self.fits(before, token)
                        if not good:
                            continue
                last[end + 1] = token
        out, at, lengths = [], len(text), self.lengths
        while at:
            token = last[at]
            if token is not None:
                out.append(token)
                at -= lengths[token]
                continue
            at -= 1
            token = alone(text[at])
            if token is not None:
                out.append(token)
            else:
                out += [self.bytes[b] for b in reversed(text[at].encode())]
        out.reverse()
        return out

    def spaces(self, n: int) -> list[int]:
        """Ids of ``n`` spaces: as many of the longest token as fit, then what merging the rest from the left gives."""
        full, rest = divmod(n, self.longest_gap)
        runs, i = [SPACE] * rest, 0
        while i + 1 < len(runs):
            if runs[i] + runs[i + 1] in self.ids:
                runs[i : i + 2] = [runs[i] + runs[i + 1]]
                i = 0
            else:
                i += 1
        return [self.ids[SPACE * self.longest_gap]] * full + [self.ids[r] for r in runs]

    def piece(self, text: str) -> bytes:
        """Packed ids of one piece: spaces and the word after them."""
        stem = text.rstrip(_MARKS)
        if stem and stem != text and text[len(stem) - 1 : len(stem) + 1] not in self.adjacent:
            # No token crosses this border, so the word and its punctuation are looked up apart.
            return self.known[stem] + self.known[text[len(stem) :]]
        if text[:2] != SPACE * 2 and text != SPACE:
            return array("i", self.tokens(text)).tobytes()
        word = text.lstrip(SPACE)
        gap = len(text) - len(word)
        out = self.tokens(SPACE + word) if word else []
        # A space that did not merge into the word belongs to the run before it.
        alone = bool(word) and out[0] == self.ids[SPACE]
        out = self.spaces(gap - (bool(word) and not alone)) + out[alone:]
        return array("i", out).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text and the end id; of a null or empty text only the end id."""
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        pieces = _PIECE.findall(marked) if len(marked) < 1_000_000 else (m.group() for m in _PIECE.finditer(marked))
        ids = b"".join(map(self.known.__getitem__, pieces))
        return np.append(np.frombuffer(ids, np.int32), np.int32(self.end))

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    """The codec of a model file's content, built once per process."""
    return Codec(model)


def model_bytes(folder: str | None = None, name: str = MODEL) -> bytes:
    """Content of a vocabulary file; ``folder`` defaults to the environment's ``TOKENIZER_DIR``.

    Only the calling process reads the file: tasks get its content.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _ids(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))


def encoded(text: Column, model: bytes) -> Column:
    """Token ids of a text, with the end id."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_one = codec(model).encode
        for batch in batches:
            yield _ids([encode_one(t.as_py()) for t in batch])

    return F.arrow_udf(encode, "array<int>")(text)


def decoded(ids: Column, model: bytes) -> Column:
    """Text of token ids; control ids give none."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_one = codec(model).decode
        for batch in batches:
            yield pa.array([decode_one(np.array(i.as_py() or [], np.int32)) for i in batch], pa.string())

    return F.arrow_udf(decode, "string")(ids)


def round_trip(text: Column, model: bytes) -> Column:
    """Struct of a text's token ``ids`` and the ``text`` they decode to, in one pass."""

    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = codec(model)
        for batch in batches:
            rows = [one.encode(t.as_py()) for t in batch]
            texts = pa.array([one.decode(r) for r in rows], pa.string())
            yield pa.StructArray.from_arrays([_ids(rows), texts], names=["ids", "text"])

    return F.arrow_udf(both, "ids array<int>, text string")(text)


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to.

    ``doc_id, n_tokens, ids_sha256, decoded_sha256``.
    """
    docs = read_table(spark, folder, "documents")
    rows = docs.select("doc_id", round_trip(F.col("text"), model_bytes(tokenizers)).alias("r"))
    return rows.select(
        "doc_id",
        F.size("r.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("r.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("r.text", 256).alias("decoded_sha256"),
    )


def tokenize(docs: DataFrame, model: bytes) -> DataFrame:
    """The documents with their token ``ids``; a column of that name is replaced."""
    return docs.withColumn("ids", encoded(F.col("text"), model))
