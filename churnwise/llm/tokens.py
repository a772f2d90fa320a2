"""Token ids of whole texts from a tokenizers file, cached per word.

``word_bpe`` style tokenizers drop white space and never join text across it, so
a text's ids are the ids of its white-space separated chunks one after another.
Corpora repeat their words, so each task keeps the ids of the chunks it has met
and asks the tokenizer only about new ones.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer

ID_BYTES = 4
CACHED_CHUNKS = 200_000  # about 120 MB in a worker, which keeps them for all later tasks
#: The tokenizer's own split rule for chunks of printable ASCII and Latin-1 letters, lower case.
_LETTERS = "a-zß-öø-ÿ"
_PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^{_LETTERS}0-9]+")
_PLAIN = re.compile(r"[!-;=-~À-ÖØ-öø-ÿ]+")  # without '<', which may open a special token


def _byte_letters() -> list[str]:
    """The printable character that byte-level BPE writes for each byte."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(0x100)]


class ChunkIds(dict):
    """Ids of a chunk of text without white space, as little-endian 32-bit integers."""

    def __init__(self, tokenizer_file: str, cached_chunks: int = CACHED_CHUNKS):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.cached_chunks = cached_chunks
        self._tokenize = self.tokenizer.model.tokenize
        self._letters = _byte_letters()

    def __missing__(self, chunk: bytes) -> bytes:
        text = chunk.decode("utf-8", "replace")
        if _PLAIN.fullmatch(text):
            pieces = _PIECES.findall(text.lower())
            if not text.isascii():
                pieces = ["".join([self._letters[b] for b in piece.encode()]) for piece in pieces]
            ids = [token.id for piece in pieces for token in self._tokenize(piece)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        if len(self) >= self.cached_chunks:
            self.clear()
        self[chunk] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def of_text(self, text: bytes) -> bytes:
        """Ids of a whole text (UTF-8)."""
        if b"<|" not in text:  # the tokenizer lowers A-Z as well, but looks for special tokens before that
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def chunk_ids(tokenizer_file: str) -> ChunkIds:
    """One cache for all tasks that a Python worker runs."""
    return ChunkIds(tokenizer_file)
