"""Byte-level pair encoding in linear time, and decoding.

Bytes are read as Latin-1 characters, so an Aho-Corasick automaton finds the longest token at each
position in one pass. From those, the encoder backtracks until all neighbouring tokens are such that
merging their bytes by rank would keep the border between them. That split is the one the merges give.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.llm.corpus import Memo, read, whole_text

VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# The split pattern published with the vocabulary: contractions, words, numbers, symbols, white space.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# The same pattern where all characters are ASCII, for the faster standard module.
ASCII_SPLIT = re.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+""", re.ASCII)

MEMO_LENGTH = 64
PART_ROWS = 500


def vocabulary(path: str | None = None) -> str:
    """The rank file's content, read where the job starts and sent to the workers."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).read_text()


@functools.lru_cache(maxsize=2)
def token_table(content: str) -> dict[int, bytes]:
    """The bytes of each token by rank; all that decoding needs."""
    pairs = (line.split() for line in content.splitlines() if line)
    return {int(rank): base64.b64decode(token) for token, rank in pairs}


def decode_ids(content: str, ids: bytes) -> bytes:
    return b"".join(map(token_table(content).__getitem__, array("I", ids)))


class ByteEncoder:
    """Encodes by a table of token ranks."""

    def __init__(self, content: str):
        self.tokens = token_table(content)
        self.ranks = {token: rank for rank, token in self.tokens.items()}
        self.sizes = {rank: len(token) for rank, token in self.tokens.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.fits = Memo(lambda pair: self.border_holds(*pair))
        self._find_merges()
        reachable = {r for r in self.tokens if r in self.parts or len(self.tokens[r]) == 1}
        self.automaton = ahocorasick.Automaton()
        for rank in reachable:
            self.automaton.add_word(self.tokens[rank].decode("latin-1"), (len(self.tokens[rank]), rank))
        self.automaton.make_automaton()
        self.shorter = {r: self._longest_prefix(self.tokens[r], reachable) for r in reachable}
        self.pieces = Memo(self.encode_piece, longest=MEMO_LENGTH)

    def _find_merges(self) -> None:
        """The last merge that makes each token, found in rank order from those before it."""
        for rank in sorted(self.tokens):
            token = self.tokens[rank]
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut], rank), self.ranks.get(token[cut:], rank)
                if max(left, right) < rank and self.border_holds(left, right):
                    self.parts[rank] = left, right
                    self.merged[left, right] = rank
                    break

    def _longest_prefix(self, token: bytes, among: set[int]) -> int | None:
        ends = (self.ranks.get(token[:n]) for n in range(len(token) - 1, 0, -1))
        return next((r for r in ends if r in among), None)

    def border_holds(self, left: int, right: int) -> bool:
        """Whether merging by rank leaves ``left`` and ``right`` apart when they are neighbours.

        Undoes the merges of both tokens from the latest on. If at some stage the two parts at the
        border had a merge of lower rank than the ones undone, it would have come first.
        """
        undone = len(self.tokens) + 1
        while True:
            if self.merged.get((left, right), undone) < undone:
                return False
            if left > right and left in self.parts or right not in self.parts:
                if left not in self.parts:
                    return True
                undone, left = left, self.parts[left][1]
            else:
                undone, right = right + 1, self.parts[right][0]

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one match of the split pattern, as little-endian unsigned 32-bit integers."""
        data = piece.encode()
        if data in self.ranks:
            return array("I", [self.ranks[data]]).tobytes()
        longest = [0] * len(data)
        for end, (size, rank) in self.automaton.iter(data.decode("latin-1")):
            longest[end - size + 1] = rank
        longest.append(None)
        sizes, fits, shorter = self.sizes, self.fits, self.shorter
        ids: list[int] = []
        dead, at, token, last = set(), 0, longest[0], None
        while at < len(data):
            while token is not None and (last is not None and not fits[last, token] or at + sizes[token] in dead):
                token = shorter[token]
            if token is None:
                dead.add(at)
                token = ids.pop()
                at -= sizes[token]
                last = ids[-1] if ids else None
            else:
                ids.append(token)
                at += sizes[token]
                last, token = token, longest[at]
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        split = ASCII_SPLIT if text.isascii() else SPLIT
        return b"".join(map(self.pieces.__getitem__, split.findall(text)))


@functools.lru_cache(maxsize=2)
def encoder(content: str) -> ByteEncoder:
    """One encoder per worker process."""
    return ByteEncoder(content)


def coder(content: str):
    """A column function from text to (ids, decoded): packed ids, and the bytes they decode to.

    Both come from one worker, and in small parts, so a task holds few texts at a time.
    """
    @F.pandas_udf("ids binary, decoded binary")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for at in range(0, len(texts), PART_ROWS):
                ids = [encoder(content).encode(t) for t in texts.iloc[at:at + PART_ROWS]]
                yield pd.DataFrame({"ids": ids, "decoded": [decode_ids(content, i) for i in ids]})

    return code


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digest of every document's ids, and digest of the bytes they decode to.

    A null or empty text has no ids, so its digests are those of no bytes.
    """
    code = coder(vocabulary())
    coded = read(spark, folder, "documents").select("doc_id", code(whole_text()).alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
