"""Word-level encoding for tokenizers that drop white space before merging.

Such a tokenizer encodes each white-space-free word on its own, so a text's ids are the ids of its
words in order, and words that occur again need no second encoding.
"""

from __future__ import annotations

import functools
import os
from array import array
from pathlib import Path

import regex
from tokenizers import Tokenizer

from rarecast.llm.corpus import Memo

VOCABULARY = "word_bpe_49k.json"

# The vocabulary's own split of a word: English contractions, letter runs, single digits, the rest.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

# Characters whose case and class no Unicode version has changed; other words go to the library.
PLAIN = regex.compile(r"[!-~¡-ɏ]*")


def vocabulary(path: str | None = None) -> str:
    """The tokenizer file's content, read where the job starts and sent to the workers."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).read_text()


def words(text: str) -> list[str]:
    """Parts between ASCII white space; empty ones stand between adjacent separators."""
    return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes words as the tokenizer would inside a text, special strings included."""

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.letters = byte_letters()
        self.pieces = Memo(self._piece)
        self.ids = Memo(self.encode)

    def _piece(self, piece: str) -> bytes:
        written = piece if piece.isascii() else "".join(self.letters[b] for b in piece.encode())
        tokens = self.tokenizer.model.tokenize(written)
        return array("I", [t.id for t in tokens]).tobytes()

    def encode(self, word: str) -> bytes:
        """The word's ids as little-endian unsigned 32-bit integers."""
        if "<|" in word or not PLAIN.fullmatch(word):
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            return array("I", ids).tobytes()
        # Plain words are in normal form C already.
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(word.lower())))

    def encode_text(self, text: str) -> bytes:
        return b"".join(map(self.ids.__getitem__, words(text)))


@functools.lru_cache(maxsize=2)
def encoder(content: str) -> WordEncoder:
    """One encoder per worker process, so its memo serves all tasks of the process."""
    return WordEncoder(content)
