"""SentencePiece byte-pair encoding by a table of last tokens, and decoding.

The encoding of every prefix of a text ends in one token. An automaton finds the tokens that end at a
position; the one that merging would keep apart from the last token before it is that prefix's last
token. When the table is full, the ids are read from its end backwards.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterator
from pathlib import Path

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rarecast.llm.corpus import Memo, read, whole_text

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"

# Parts that merges never join: runs of letters and of other characters, each with the white space before
# it. Vocabularies with tokens across such borders are encoded between white space only.
LETTER_RUNS = regex.compile(r"▁*+(?:[\p{L}\p{M}]+|[^\p{L}\p{M}▁]+|$)")
WORDS = regex.compile(r"▁*+(?:[^▁]+|$)")

MEMO_LENGTH = 64
MEMO_RUNS = 600_000
PART_ROWS = 500


def vocabulary(path: str | None = None) -> bytes:
    """The model file's content, read where the job starts and sent to the workers."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).read_bytes()


class PieceCoder:
    """Encodes and decodes by a byte-pair model with byte fallback and a leading white space.

    Tokens of white space alone must merge after all others, from the left; a run of it then becomes the
    longest tokens that fit.
    """

    def __init__(self, model: bytes):
        source = SentencePieceProcessor(model_proto=model)
        self.begin, self.end = source.bos_id(), source.eos_id()
        self.texts: dict[int, str] = {}
        self.bytes: dict[int, int] = {}
        for i in range(source.get_piece_size()):
            if source.is_byte(i):
                self.bytes[i] = int(source.id_to_piece(i)[1:-1], 16)
            elif not source.is_control(i) and not source.is_unknown(i):
                self.texts[i] = source.id_to_piece(i)
        self.byte_ids = {value: i for i, value in self.bytes.items()}
        self.ids = {text: i for i, text in self.texts.items()}
        self.sizes = {i: len(text) for i, text in self.texts.items()}
        self.spaces = sorted(((len(t), i) for t, i in self.ids.items() if not t.strip(SPACE)), reverse=True)
        self.fits = Memo(lambda pair: self.stay_apart(*pair))
        self._find_merges(sorted((i for t, i in self.ids.items() if len(t) > 1 and t.strip(SPACE)),
                                 key=lambda i: -source.get_score(i)))
        self.automaton = ahocorasick.Automaton()
        for i, text in self.texts.items():
            if len(text) == 1 or i in self.parts:
                self.automaton.add_word(text, (len(text), i))
        self.automaton.make_automaton()
        self.written = {i: t.replace(SPACE, " ") for i, t in self.texts.items()} | {self.begin: "", self.end: ""}
        whole = all(LETTER_RUNS.fullmatch(t) for t in self.texts.values())
        self.split = LETTER_RUNS if whole else WORDS
        self.runs = Memo(self.encode_run, MEMO_RUNS, longest=MEMO_LENGTH)

    def _find_merges(self, by_turn: list[int]) -> None:
        """The turn and the two parts of the merge that makes each token, and the merges by their parts."""
        self.turn: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        for turn, token in enumerate(by_turn):
            text = self.texts[token]
            for cut in range(1, len(text)):
                pair = self.ids.get(text[:cut]), self.ids.get(text[cut:])
                if all(p in self.turn or p is not None and len(self.texts[p]) == 1 for p in pair) and self.stay_apart(*pair):
                    self.turn[token], self.parts[token], self.merges[pair] = turn, pair, turn
                    break

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay as they are, however early their parts meet.

        Takes back the merges of both, latest first. A merge across the border that has its turn before
        the one taken back would have come first; on equal turns the one further left does.
        """
        turn, parts, before = self.turn, self.parts, len(self.texts)
        while True:
            if self.merges.get((left, right), before) < before:
                return False
            if left not in parts and right not in parts:
                return True
            if turn.get(left, -1) > turn.get(right, -1):
                before, left = turn[left], parts[left][1]
            else:
                before, right = turn[right] + 1, parts[right][0]

    def last_tokens(self, text: str) -> list[int | None]:
        """The last token of each prefix, by its length. A character without a token has its negative code."""
        last: list[int | None] = [None] * (len(text) + 1)
        if not self.ids.keys() >= set(text):
            for at, char in enumerate(text, 1):
                if char not in self.ids:
                    last[at] = -ord(char) - 1
        fits = self.fits
        for at, (size, token) in self.automaton.iter(text):
            at += 1
            if last[at] is None:
                before = last[at - size]
                if size == at or before is not None and fits[before, token]:
                    last[at] = token
        return last

    def encode_run(self, run: str) -> bytes:
        """Ids of one match of the split pattern, as little-endian unsigned 32-bit integers."""
        text = run.lstrip(SPACE)
        spaces = len(run) - len(text)
        ids: list[int] = []
        if text:
            text = SPACE * (spaces > 0) + text
            last, at = self.last_tokens(text), len(text)
            sizes = self.sizes
            while at:
                token = last[at]
                if token < 0:
                    ids += [self.byte_ids[b] for b in reversed(chr(-token - 1).encode())]
                    at -= 1
                else:
                    ids.append(token)
                    at -= sizes[token]
            if spaces and ids[-1] == self.ids[SPACE]:
                ids.pop()
            else:
                spaces -= spaces > 0
        ids.reverse()
        if spaces:
            ids = self.blank(spaces) + ids
        return array("I", ids).tobytes()

    def blank(self, spaces: int) -> list[int]:
        ids: list[int] = []
        for size, token in self.spaces:
            ids += [token] * (spaces // size)
            spaces %= size
        return ids

    def encode(self, text: str) -> bytes:
        """All ids of a text between the begin and end ids, packed as 32-bit integers."""
        runs = self.split.findall(SPACE + text.replace(" ", SPACE)) if text else []
        edges = array("I", [self.begin, self.end]).tobytes()
        return b"".join([edges[:4], *map(self.runs.__getitem__, runs), edges[4:]])

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, without the white space that encoding adds in front."""
        listed = array("I", ids)
        if self.bytes.keys().isdisjoint(listed):
            return "".join(map(self.written.__getitem__, listed)).removeprefix(" ")
        data = b"".join(bytes([self.bytes[i]]) if i in self.bytes else self.written[i].encode() for i in listed)
        return data.decode("utf-8", "replace").removeprefix(" ")


@functools.lru_cache(maxsize=2)
def coder(model: bytes) -> PieceCoder:
    """One coder per worker process, so its memo serves all tasks of the process."""
    return PieceCoder(model)


def coded(model: bytes):
    """A column function from text to (ids, decoded): packed ids, and the text they decode to."""
    @F.pandas_udf("ids binary, decoded string")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = coder(model)
        for texts in batches:
            # Small parts, so a task holds the ids of few texts at a time.
            for at in range(0, len(texts), PART_ROWS):
                ids = [own.encode(t) for t in texts.iloc[at:at + PART_ROWS]]
                yield pd.DataFrame({"ids": ids, "decoded": [own.decode(i) for i in ids]})

    return code


def piece_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digest of every document's ids, and digest of the text they decode to.

    A null or empty text has the begin and end ids alone. Repeated rows are encoded each.
    """
    code = coded(vocabulary())
    rows = read(spark, folder, "documents").select("doc_id", code(whole_text()).alias("coded"))
    return rows.select("doc_id", "coded.*").select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
