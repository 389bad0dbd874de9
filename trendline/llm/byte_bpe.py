"""Byte-level BPE: texts to token ids by a table of ranks, and back.

Every byte is written as a character of its own, so that the vocabulary is
plain text; the tokenizers library merges these characters by rank.  A text is
cut before spaces first, and each different word is merged once while a task
remembers it.  Decoding turns the characters back into bytes; a character that
is split over several tokens comes together again.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from trendline.llm.arrow_text import lists, utf8

#: Characters of words whose tokens a task keeps at hand.
KNOWN_CHARS = 4_000_000
#: Where the text must be cut with more care: a space after white space.
_WIDE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S)(?= )")
#: Stands between pieces that are merged at once; no byte is written like this.
_APART = "\n"


def byte_letters() -> dict[int, str]:
    """A printable character for every byte: its own in Latin-1, or one from U+0100 on."""
    own = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


def _read(table: bytes) -> dict[bytes, int]:
    """Tokens and their ranks, from lines of base64 and rank."""
    return {base64.b64decode(token): int(n) for token, n in map(bytes.split, table.splitlines())}


class Tokens:
    """The bytes of every token in a row, and for each rank where its own begin and how many they are."""

    def __init__(self, table: bytes) -> None:
        rank = _read(table)
        sizes = np.zeros(1 + max(rank.values(), default=-1), np.int64)
        sizes[list(rank.values())] = [len(t) for t in rank]
        self.sizes, self.begins = sizes, np.cumsum(sizes) - sizes
        self.data = np.frombuffer(b"".join(sorted(rank, key=rank.get)), np.uint8)


class Ranks:
    """A vocabulary in which a token's rank is its id, as a model that merges pieces of text."""

    def __init__(self, table: bytes) -> None:
        letters, rank = byte_letters(), _read(table)
        spelled = {token: "".join(map(letters.__getitem__, token)) for token in rank}
        # Any two tokens that make a token may merge, whatever they are themselves made of.
        merges = [(spelled[t[:i]], spelled[t[i:]]) for t in sorted(rank, key=rank.get) for i in range(1, len(t))
                  if t[:i] in rank and t[i:] in rank]
        self.apart = 1 + max(rank.values(), default=-1)
        self.model = Tokenizer(BPE(vocab={**{spelled[t]: n for t, n in rank.items()}, _APART: self.apart}, merges=merges))
        self.letters, self.lines = letters, letters | {ord(_APART): _APART}

        # Some tokens are not what their characters merge to; a piece that is one stays whole all the same.
        tokens = [t for t in rank if _APART.encode() not in t]
        self.whole = {t: rank[t].to_bytes(4, "little") for t, x in zip(tokens, self._merged(b"\n".join(tokens)), strict=True) if len(x) != 4}
        self.whole |= {t: n.to_bytes(4, "little") for t, n in rank.items() if _APART.encode() in t}

    def _merged(self, pieces: bytes) -> list[bytes]:
        """Ids of the lines of ``pieces``, as unsigned 32-bit integers."""
        text = pieces.decode("latin-1").translate(self.lines)
        ids = np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends, raw = (4 * np.flatnonzero(ids == self.apart)).tolist(), ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *(e + 4 for e in ends)], [*ends, len(raw)], strict=True)]

    def merged(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of matches of the split pattern, none of them empty."""
        plain = [p for p in pieces if _APART not in p]
        found = dict(zip(plain, self._merged("\n".join(plain).encode()), strict=True)) if plain else {}
        for piece in pieces if len(plain) < len(pieces) or self.whole else ():
            raw = piece.encode()
            if raw in self.whole:
                found[piece] = self.whole[raw]
            elif _APART in piece:
                spelled = raw.decode("latin-1").translate(self.letters)
                found[piece] = np.array(self.model.encode_batch_fast([spelled], add_special_tokens=False)[0].ids, "<u4").tobytes()
        return found


@cache
def _ranks(table: bytes) -> Ranks:
    return Ranks(table)


@cache
def _tokens(table: bytes) -> Tokens:
    """For tasks that only read ids, as the merging model takes much more memory."""
    return Tokens(table)


def _words(text: str) -> list[str]:
    """``text`` cut before the spaces that follow something other than white space."""
    if _WIDE.search(text):
        return _CUT.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


@cache
def encoder(table: bytes, pattern: str) -> Callable[[list[str]], list[bytes]]:
    """Function from texts to their ids as unsigned 32-bit integers.

    No match of ``pattern`` may go on from anything else into white space, as
    texts are cut there, and a run of letters with a space before it or none
    must be one match.
    """
    ranks, split, known, size = _ranks(table), regex.compile(pattern), {}, 0

    def encode(texts: list[str]) -> list[bytes]:
        nonlocal size
        rows = [_words(t) for t in texts]
        if size > KNOWN_CHARS:
            known.clear()
            size = 0
        new = set().union(*rows).difference(known)
        single = {w for w in new if w.isascii() and w[1:].isalpha() and (w[0] == " " or w[0].isalpha())}
        cut = {w: split.findall(w) for w in new.difference(single)}
        pieces = list(single.union(*cut.values()).difference(known))
        for at in range(0, len(pieces), 8192):
            known.update(ranks.merged(pieces[at:at + 8192]))
        known.update({word: b"".join(map(known.__getitem__, found)) for word, found in cut.items()})
        ids = [b"".join(map(known.__getitem__, row)) for row in rows]
        size += sum(map(len, pieces)) + sum(map(len, cut))
        return ids

    return encode


def _flat(rows: pa.Array) -> tuple[np.ndarray, list[int]]:
    """All ids of a column of id arrays, and where each row ends, from 0; a null row is empty."""
    ends = np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy())
    return rows.flatten().to_numpy(), [0, *ends.tolist()]


def _cut(data: np.ndarray | bytearray, ends: list[int], rows: pa.Array) -> pa.Array:
    """A binary column of the parts of ``data`` between ``ends``, null where ``rows`` is; the bytes are not copied."""
    found = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(np.array(ends, np.int32)), pa.py_buffer(data)])
    return pc.if_else(rows.is_valid(), found, pa.scalar(None, pa.binary())) if rows.null_count else found


def _parts(rows: pa.Array) -> Iterator[pa.Array]:
    for at in range(0, len(rows), 256):
        yield rows.slice(at, 256)


def _table(ranks_file: str) -> bytes:
    with open(ranks_file, "rb") as file:
        return file.read()


def encoded(text: Column, ranks_file: str, pattern: str) -> Column:
    """Token ids of a text column.

    Null reads as empty; an empty text has no tokens.  Strings of special
    tokens are ordinary text.  The file is read here and sent to the tasks.
    """
    table = _table(ranks_file)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = encoder(table, pattern)
        for texts in batches:
            for part in _parts(texts):  # handed on at once, so that a task never holds the ids of a whole batch
                yield lists([np.frombuffer(x, "<i4") for x in convert([t or "" for t in part.to_pylist()])], pa.int32())

    # Otherwise every expression that uses the ids would encode the text anew.
    return encode.asNondeterministic()(text)


def token_starts(text: Column, ids: Column, ranks_file: str) -> Column:
    """The character of ``text`` in which each of its tokens begins; tokens that split a character share it."""
    table = _table(ranks_file)

    @F.arrow_udf("array<int>")
    def find(texts: pa.Array, rows: pa.Array) -> pa.Array:
        sizes, out = _tokens(table).sizes, []
        (offsets, data), (found, ends) = utf8(texts), _flat(rows)
        for a, b, i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist(), ends[:-1], ends[1:], strict=True):
            character, lengths = np.cumsum((data[a:b] & 0xC0) != 0x80) - 1, sizes[found[i:j]]
            out.append(character[np.cumsum(lengths) - lengths].astype(np.int32))
        return lists(out, pa.int32())

    return find(text, ids)


def read_ids(rows: pa.Array, table: bytes) -> pa.Array:
    """The bytes of each row of ids, built in one buffer, part by part."""
    tokens, out, cuts = _tokens(table), bytearray(), [0]
    for part in _parts(rows):
        found, ends = _flat(part)
        sizes = tokens.sizes[found]
        upto = np.concatenate(([0], np.cumsum(sizes)))
        cuts += (len(out) + upto[ends[1:]]).tolist()
        out += tokens.data[np.repeat(tokens.begins[found] - upto[:-1], sizes) + np.arange(upto[-1])].tobytes()
    return _cut(out, cuts, rows)


def decoded(ids: Column, ranks_file: str) -> Column:
    """Bytes that a column of id arrays stands for; null stays null.

    Whole texts give valid UTF-8.  Where a row begins or ends within a
    character, its bytes are there as far as the tokens have them.
    """
    table = _table(ranks_file)

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        return read_ids(rows, table)

    return decode(ids)


def little_endian(ids: Column) -> Column:
    """Id arrays as unsigned 32-bit integers in a row; null stays null."""

    @F.arrow_udf("binary")
    def write(rows: pa.Array) -> pa.Array:
        found, ends = _flat(rows)
        return _cut(found.astype("<i4", copy=False), [4 * end for end in ends], rows)

    return write(ids)
