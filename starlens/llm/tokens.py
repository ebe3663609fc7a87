"""Token ids of whole texts with a public tokenizer file.

Byte-level BPE never merges across a space that a visible character follows,
so a text can be cut before each such space and every distinct piece encoded
once per Python worker. Corpora repeat their words, which makes this several
times faster than encoding each text anew, with the same ids.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

CUT = re.compile(r" (?=\S)")
#: Pieces of one generation in a Python worker's cache (about 200 bytes each). Beyond that they become the old
#: generation, from which those in use return; so frequent pieces stay and rare ones go.
CACHED_PIECES = 300_000


#: Byte-level vocabularies write each byte as a visible character: most Latin-1 ones as themselves, the rest from U+0100 on.
_SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARS = dict(zip([*_SHOWN, *sorted(set(range(256)) - set(_SHOWN))], [*_SHOWN, *range(0x100, 0x144)]))


class _Blank(Exception):
    """A text has a space or line end that white space or its end follows, where it can't be cut."""


#: What may follow a word directly: the tokenizer takes a run of such signs as one part, apart from the word.
SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
SPACE = chr(BYTE_CHARS[ord(" ")])


class _Pieces(dict):
    """Piece -> its ids as unsigned 32-bit integers in bytes.

    A piece follows a space, or begins with a line end that parts two words.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.old: dict[str, bytes] = {}
        self.signs: dict[str, bytes] = {}
        self.line_end = self.encode("\n")

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def word(self, letters: str, before: str) -> bytes:
        """The ids of a word, which the model takes as it is, without the steps before it."""
        shown = letters if letters.isascii() else letters.encode().decode("latin-1").translate(BYTE_CHARS)
        return array("I", [token.id for token in self.model.tokenize(before + shown)]).tobytes()

    def run(self, signs: str) -> bytes:
        """The ids of signs that follow a word."""
        ids = self.signs.get(signs)
        if ids is None:
            ids = self.encode(signs)
            if len(self.signs) < 10_000:
                self.signs[signs] = ids
        return ids

    def __missing__(self, piece: str) -> bytes:
        line_end = piece[:1] == "\n"
        if not piece[line_end:] or piece[line_end].isspace():
            raise _Blank
        if len(self) >= CACHED_PIECES:
            self.old = dict(self)
            self.clear()
        ids = self.old.get(piece)
        if ids is None:
            letters = piece.rstrip(SIGNS)
            if len(letters) < len(piece) and letters[line_end:].isalpha():
                ids = self[letters] + self.run(piece[len(letters):])
            elif line_end:
                ids = self.line_end + (self.word(piece[1:], "") if piece[1:].isalpha() else self.encode(piece[1:]))
            else:
                ids = self.word(piece, SPACE) if piece.isalpha() else self.encode(" " + piece)
        self[piece] = ids
        return ids


@functools.lru_cache(maxsize=2)
def _pieces(path: str) -> _Pieces:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    tokenizer.model._resize_cache(0)  # it would only see pieces that are new
    return _Pieces(tokenizer)


def encode_text(text: str | None, path: str) -> bytes:
    """The ids of one text, each as four bytes in the machine's order; none for null."""
    if not text:
        return b""
    pieces = _pieces(path)
    first, *rest = text.replace("\n", " \n").split(" ")
    try:
        return pieces.encode(first) + b"".join(map(pieces.__getitem__, rest))
    except _Blank:  # rare; such pieces are never kept, so they always end up here
        first, *rest = CUT.split(text)
        return pieces.encode(first) + b"".join(map(pieces.__getitem__, rest))


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def with_token_counts(df: DataFrame, text: str, id_column: str, tokenizer: str) -> DataFrame:
    """(id, n_tokens) of every row; a null or empty text has no tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [len(encode_text(t.as_py(), tokenizer)) // 4 for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64())], [id_column, "n_tokens"])

    narrow = df.select(id_column, text)
    return narrow.mapInArrow(count, f"`{id_column}` {narrow.schema[0].dataType.simpleString()}, n_tokens long")


def token_lists(ids: list[bytes], end_id: int | None = None) -> pa.ListArray:
    """Ids in bytes as an Arrow list column, ``end_id`` added to each list."""
    end = b"" if end_id is None else array("I", [end_id]).tobytes()
    values = np.frombuffer(b"".join([part for x in ids for part in (x, end)]), np.int32)
    sizes = np.fromiter((len(x) + len(end) for x in ids), np.int64, len(ids)) // 4
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
