"""Cut texts where a tokenizer always starts a new word, and remember each piece's tokens.

Byte-level and word-level BPE split a text into words before they merge anything, and
always between visible text and white space after it, and between letters and marks
after them. Texts cut there can be encoded piece by piece, and most pieces come again
and again.
"""

from __future__ import annotations

import array
import functools
import os
import re
from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Unicode characters with the White_Space property, and the letters of Latin scripts
# but for U+0130, whose lower case ends in a combining dot that joins marks after it.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LATIN = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f"
# Words end before white space, and a run of letters before ASCII marks and digits;
# not before "|", so that added tokens like <|endoftext|> stay whole.
cut = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}{LATIN}]*[{LATIN}]+(?=[!-@\\[-`{{}}~{WHITE_SPACE}]|\\Z)"
                 f"|[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+").findall

latin_word = re.compile(f"[{WHITE_SPACE}]*([{LATIN}]+)").fullmatch


def _bytes_like(pattern: str) -> np.ndarray:
    """For each byte, whether it is an ASCII character that matches."""
    return np.array([n < 0x80 and re.fullmatch(pattern, chr(n)) is not None for n in range(256)])


WHITE, LETTER, MARK = map(_bytes_like, (f"[{WHITE_SPACE}]", "[A-Za-z]", "[!-@\\[-`{}~]"))


def _codes(pattern: str) -> np.ndarray:
    """The UTF-8 bytes, as one number, of each matching character outside ASCII."""
    return np.array([int.from_bytes(chr(n).encode()) for n in range(0x80, 0x3001) if re.fullmatch(pattern, chr(n))])


WIDE_WHITE, WIDE_LETTERS = _codes(f"[{WHITE_SPACE}]"), _codes(f"[{LATIN}]")

REMEMBERED_PIECES = 300_000
LONGEST_REMEMBERED = 100
ENCODED_AT_ONCE = 4_000_000


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The tokenizer's JSON, read where the job starts; tasks get it with their code."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class PieceMemory:
    """What the tokenizer makes of each piece, kept for a bounded number of pieces.

    Pieces seen lately stay: when the newer half is full, it replaces the older half.
    """

    def __init__(self, model: str, of_ids: Callable):
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        for token in self.tokenizer.get_added_tokens_decoder().values():
            if cut(token.content) != [token.content]:
                raise ValueError(f"texts can't be cut safely around the added token {token.content!r}")
        self.drops_white_space = not self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.letters = self._letters() if self.drops_white_space else None
        self.lower = np.arange(256, dtype="uint8")
        for n in np.flatnonzero(LETTER) if self.letters else ():
            if self.letters[n] == self.letters[n | 32]:
                self.lower[n] = n | 32
        self.of_ids = of_ids
        self.newer: dict[str, object] = {}
        self.older: dict[str, object] = {}

    def _letters(self) -> dict[int, str] | None:
        """How the model's vocabulary writes each Latin letter, if words are written letter by letter."""
        own = self.tokenizer
        if not own.normalizer or not own.pre_tokenizer or any(
                latin_word(token.content) for token in own.get_added_tokens_decoder().values()):
            return None

        def words(text: str) -> list[str]:
            return [word for word, _ in own.pre_tokenizer.pre_tokenize_str(own.normalizer.normalize_str(text))]

        letters = {n: "".join(words(chr(n))) for n in range(0x250) if latin_word(chr(n))}
        return letters if words("".join(map(chr, letters))) == ["".join(letters.values())] else None

    def alike(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces without ASCII white space, and plain words in lower case where the
        model writes both cases alike, so that fewer pieces differ. Needs ``letters``."""
        other = np.append(0, np.cumsum(~(LETTER | WHITE)[data]))[bounds]
        plain = np.repeat(np.diff(other) == 0, np.diff(bounds))
        kept = ~WHITE[data]
        return np.where(plain, self.lower[data], data)[kept], np.append(0, np.cumsum(kept))[bounds]

    def learn(self, pieces: Iterable[str]) -> dict[str, object]:
        """A mapping that holds all ``pieces``; valid until the next call."""
        if len(self.newer) > REMEMBERED_PIECES // 2:
            self.older = {p: v for p, v in self.newer.items() if len(p) <= LONGEST_REMEMBERED}
            self.newer = {}
        missing = []
        for piece in set(pieces).difference(self.newer):
            if piece in self.older:
                self.newer[piece] = self.older[piece]
            else:
                missing.append(piece)
        if self.letters:
            missing = self._learn_words(missing)
        for start in range(0, len(missing), 2_000):
            some = missing[start:start + 2_000]
            self.newer.update(zip(some, map(self.of_ids, self._encoded(some))))
        return self.newer

    def _learn_words(self, pieces: list[str]) -> list[str]:
        """Give plain words to the model without normalizing and splitting them; returns the other pieces."""
        others, tokenize = [], self.tokenizer.model.tokenize
        for piece in pieces:
            if word := latin_word(piece):
                self.newer[piece] = self.of_ids([token.id for token in tokenize(word[1].translate(self.letters))])
            else:
                others.append(piece)
        return others

    def _encoded(self, pieces: list[str]) -> Iterable[list[int]]:
        """The ids of each piece. If line breaks leave no token, one text of many lines is
        encoded faster than many short texts, and the offsets tell its tokens apart."""
        if not self.drops_white_space:
            return [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        whole = self.tokenizer.encode("\n".join(pieces), add_special_tokens=False)
        starts = np.fromiter((start for start, _ in whole.offsets), "int64", len(whole.ids))
        ends = np.searchsorted(starts, np.cumsum([len(piece) + 1 for piece in pieces])).tolist()
        ids = whole.ids
        return [ids[a:b] for a, b in zip([0, *ends], ends)]


def in_portions(texts: Iterable[str], characters: int = 1_000_000) -> Iterable[list[str]]:
    """Consecutive texts in lists of about so many characters, at least one text each."""
    portion, size = [], 0
    for text in texts:
        portion.append(text)
        size += len(text)
        if size >= characters:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Where words start in UTF-8 bytes: at white space after anything else, and at ASCII marks
    and digits after a Latin letter. The first byte is not marked."""
    white, mark = WHITE[data], MARK[data]
    starts = np.zeros(len(data), bool)
    starts[1:] = white[1:] & ~white[:-1] | mark[1:] & LETTER[data[:-1]]
    wide = np.flatnonzero((white | mark)[1:] & (data[:-1] >= 0x80)) + 1
    pair = data[wide - 2].astype("int64") << 8 | data[wide - 1]
    after_white = np.isin(pair, WIDE_WHITE) | np.isin(data[wide - 3].astype("int64") << 16 | pair, WIDE_WHITE)
    starts[wide] = np.where(white[wide], ~after_white, np.isin(pair, WIDE_LETTERS))
    return starts


def distinct_pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The distinct pieces of UTF-8 bytes, as they first appear, and each piece's place among them."""
    # Neighbouring pieces share their bounds, so the bytes themselves are the column's buffer.
    pieces = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
    return pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), pieces.indices.to_numpy()


@functools.cache
def id_memory(model: str) -> PieceMemory:
    return PieceMemory(model, lambda ids: array.array("I", ids).tobytes())


def encode_texts(model: str, texts: Iterable[str]) -> Iterable[bytes]:
    """The token ids of each text as unsigned 32-bit integers."""
    memory = id_memory(model)
    for portion in in_portions(texts, ENCODED_AT_ONCE):
        encoded = [text.encode() for text in portion]
        ends = np.cumsum([0, *map(len, encoded)])
        data = np.frombuffer(b"".join(encoded), "uint8")
        starts = np.append(piece_starts(data), True)
        starts[ends] = True
        bounds = np.flatnonzero(starts)
        text_ends = np.searchsorted(bounds, ends)
        if memory.letters:
            data, bounds = memory.alike(data, bounds)
        distinct, piece = distinct_pieces(data, bounds)
        own = list(map(memory.learn(distinct).__getitem__, distinct))
        sizes = np.fromiter(map(len, own), "int64", len(own)) // 4
        upto = np.cumsum(np.append(0, sizes[piece]))
        place = np.repeat((np.cumsum(sizes) - sizes)[piece] - upto[:-1], sizes[piece]) + np.arange(upto[-1])
        ids = np.frombuffer(b"".join(own), "uint32")[place]
        for start, end in pairwise(upto[text_ends].tolist()):
            yield ids[start:end].tobytes()
