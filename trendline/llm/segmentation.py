"""SentencePiece segmentations sampled without replacement, and their decoding.

All ways to cut a text into pieces form a lattice.  Adding Gumbel noise to the
log probability of every path and keeping the k largest draws k distinct
segmentations.  The search never lists the paths: it knows the largest noisy
value of every set of paths that leave a found one at the same place, opens the
best set next and samples its best member (a perturbed best-first search whose
bounds are exact).  The value of the set that would come next gives each
drawn segmentation its inclusion probability.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.llm.arrow_text import lists, mix

#: Lattice edges a task keeps at hand.
KNOWN_EDGES = 2_000_000
#: Words whose lattices are built at once.
WORDS_AT_ONCE = 4096
_CHUNK = re.compile(" *[^ ]+| +")


class Pieces:
    """Vocabulary of a model: text, id and log weight of every piece, with spaces for the model's space mark.

    Pieces are weighted by their rank (Zipf's law), as merge-based models
    carry no probabilities.  A character without a piece falls back to bytes.
    The model must not normalise texts.
    """

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        reader = SentencePieceProcessor(model_proto=model)
        ids = range(reader.get_piece_size())
        self.bytes = {int(reader.id_to_piece(i)[3:5], 16): i for i in ids if reader.is_byte(i)}
        plain = [i for i in ids if not (reader.is_byte(i) or reader.is_control(i) or reader.is_unknown(i) or reader.is_unused(i))]
        order = sorted(plain, key=lambda i: (-reader.get_score(i), i))
        self.known = {reader.id_to_piece(i).replace("▁", " "): (i, -math.log(rank + 2.7)) for rank, i in enumerate(order)}
        self.longest = max(map(len, self.known), default=1)
        self.rare = -math.log(len(order) + 2.7)
        texts = {i: p.encode() for p, (i, _) in self.known.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        #: The bytes of all pieces in a row, and for every id where its own begin and how many they are.
        self.letters = np.frombuffer(b"".join(texts.get(i, b"") for i in ids), np.uint8)
        self.sizes = np.array([len(texts.get(i, b"")) for i in ids], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that every text begins with; ids without text give none."""
        sizes = self.sizes[ids]
        moved = np.repeat(self.starts[ids] - np.cumsum(sizes) + sizes, sizes)
        return self.letters[moved + np.arange(len(moved))].tobytes().decode("utf-8", "replace")[1:]


def _runs(points: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the first 1, 2, 3 ... values of each row."""
    total = np.zeros(len(points), np.uint64)
    for column in points.T:
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + column + np.uint64(1))
        yield total


class Lattices:
    """Lattices of words, built for many words at once.

    A node is a character of a word.  Its edges lie in a row from ``first``,
    each with the summed probability up to it in ``upto``.
    """

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        begun: list[list[np.ndarray]] = [[] for _ in range(pieces.longest)]
        ended: list[tuple[np.ndarray, list]] = [(np.zeros(0, np.uint64), [])] * pieces.longest
        for n in range(1, pieces.longest + 1):
            same = [(text, found) for text, found in pieces.known.items() if len(text) == n]
            points = np.frombuffer("".join(t for t, _ in same).encode("utf-32-le"), np.uint32).astype(np.uint64)
            for i, hashes in enumerate(_runs(points.reshape(-1, n))):
                begun[i].append(hashes)
            ended[n - 1] = hashes, [found for _, found in same]
        #: For every length the hashes of all beginnings of pieces, with id and weight where the piece ends there.
        self.heads = []
        for hashes, (whole, found) in zip(begun, ended, strict=True):
            keys = np.unique(np.concatenate(hashes))
            ids, weights = np.full(len(keys), -1), np.zeros(len(keys))
            place = np.searchsorted(keys, whole)
            ids[place], weights[place] = [f[0] for f in found], [f[1] for f in found]
            self.heads.append((keys, ids, weights))
        self.ascii = np.array([pieces.bytes.get(b, -1 - b) for b in range(0x80)])
        self.clear()

    def clear(self) -> None:
        """Forget all words."""
        self.roots: dict[str, int] = {}
        self.first, self.upto, self.logs, self.to, self.piece = array("q"), array("f"), array("d"), array("i"), array("i")

    def add(self, words: list[str]) -> None:
        """Build the lattices of ``words``, none of them known yet or empty."""
        for i in range(0, len(words), WORDS_AT_ONCE):
            self._build(words[i:i + WORDS_AT_ONCE])

    def _build(self, words: list[str]) -> None:
        lengths = np.array([len(w) for w in words])
        ends = np.cumsum(lengths)
        points = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        end = np.repeat(ends, lengths)
        starts, stops, ids, weights = self._matches(points, end)
        ahead = end[starts] - starts  # a word's last characters come first
        order = np.argsort(ahead * (len(points) + 1) + starts, kind="stable")
        left, right, ids, value, ahead = (x[order] for x in (starts, stops, ids, weights, ahead))
        inner = right < end[left]
        groups = np.flatnonzero(np.append(True, left[1:] != left[:-1]))  # edges of one node
        steps = np.flatnonzero(np.append(np.append(True, np.diff(ahead[groups]) > 0), True))
        groups, rest = np.append(groups, len(left)), np.zeros(len(points) + 1)
        for i, j in zip(steps[:-1].tolist(), steps[1:].tolist(), strict=True):
            a, b = groups[i], groups[j]
            value[a:b] += np.where(inner[a:b], rest[right[a:b]], 0.0)
            rest[left[groups[i:j]]] = np.logaddexp.reduceat(value[a:b], groups[i:j] - a)
        logs = np.minimum(0.0, value - rest[left])
        sums = np.concatenate(([0.0], np.cumsum(np.exp(logs))))
        upto = sums[1:] - np.repeat(sums[groups[:-1]], np.diff(groups))
        upto[groups[1:] - 1] = 1.0
        node, edge = len(self.first), len(self.to)
        first = np.zeros(len(points), np.int64)
        first[left[groups[:-1]]] = groups[:-1] + edge
        self.roots.update(zip(words, (node + ends - lengths).tolist(), strict=True))
        for store, new in ((self.first, first), (self.upto, upto), (self.logs, logs),
                           (self.to, np.where(inner, right + node, -1)), (self.piece, ids)):
            store.frombytes(new.astype(store.typecode).tobytes())

    def views(self) -> tuple[np.ndarray, ...]:
        """The table as arrays; no word can be added while they are in use."""
        return tuple(np.frombuffer(store, store.typecode) if store else np.zeros(0, store.typecode)
                     for store in (self.upto, self.logs, self.first, self.to, self.piece))

    def _matches(self, points: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, end, id and weight of every piece in the words; id -1 - c for a character c without one."""
        at, total, found = np.arange(len(points)), np.zeros(len(points), np.uint64), []
        for i, (keys, ids, weights) in enumerate(self.heads):
            total = mix(total * np.uint64(0x9E3779B97F4A7C15) + points[at + i] + np.uint64(1))
            place = np.minimum(np.searchsorted(keys, total), len(keys) - 1)
            begins = keys[place] == total
            whole = begins & (ids[place] >= 0)
            found.append((at[whole], at[whole] + i + 1, ids[place[whole]], weights[place[whole]]))
            if i == 0:
                bare = np.setdiff1d(at, at[whole], assume_unique=True)
                size = 1 + (points[bare] > 0x7F) + (points[bare] > 0x7FF) + (points[bare] > 0xFFFF)
                char = points[bare].astype(np.int64)
                ids_of = np.where(char < 0x80, self.ascii[np.minimum(char, 0x7F)], -1 - char)
                found.append((bare, bare + 1, ids_of, self.pieces.rare * size))
            going = begins & (at + i + 1 < end[at])
            at, total = at[going], total[going]
        return tuple(np.concatenate(c) for c in zip(*found, strict=True))


@cache
def _lattices(model: bytes) -> Lattices:
    """One store for all tasks that a worker runs."""
    return Lattices(Pieces(model))


class _Path:
    """A drawn segmentation: its edges, the word of each, its log probability and the bounds of its branches.

    ``bounds[i]`` is the largest noisy value among the paths that leave this
    one at edge i; ``shut[i]`` holds the edges already taken there.
    """

    def __init__(self, edges: np.ndarray, words: np.ndarray) -> None:
        self.edges, self.words, self.shut = edges, words, {}
        self.log, self.bounds = 0.0, np.zeros(0)


def _walk(table: tuple[np.ndarray, ...], nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A random path from each node to the end of its word: the edges in order, and their start's place."""
    upto, _, first, to, _ = table
    at, edges, owners = np.arange(len(nodes)), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(nodes):
        seeds = mix(seeds + np.uint64(0x9E3779B97F4A7C15))
        drawn, chance = first[nodes], (seeds >> np.uint64(11)) * 2.0**-53
        while (short := upto[drawn] <= chance).any():
            drawn = drawn + short
        edges.append(drawn)
        owners.append(at)
        nodes = to[drawn]
        going = nodes >= 0
        nodes, at, seeds = nodes[going], at[going], seeds[going]
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(edges)[order], owner[order]


def _bound(path: _Path, logs: np.ndarray, value: float, at: int, random: np.random.Generator) -> None:
    """Set the bounds of a path of noisy value ``value`` that left an older one at edge ``at`` (-1: none)."""
    steps = logs[path.edges]
    before = np.concatenate(([0.0], np.cumsum(steps)))
    with np.errstate(divide="ignore"):
        mass = before[:-1] + np.log(-np.expm1(steps))
    if at >= 0:
        mass[:at] = -np.inf  # those branches belong to the older path
        left = 1 - math.fsum(math.exp(logs[e]) for e in path.shut[at])
        mass[at] = before[at] + math.log(left) if left > 1e-12 else -np.inf
    path.log = float(before[-1])
    path.bounds = -np.logaddexp(-value, np.log(random.standard_exponential(len(mass))) - mass)


def _other(edge: int, shut: set[int], table: tuple[np.ndarray, ...], random: np.random.Generator) -> int:
    """Another edge of the same node, drawn from those not yet taken there."""
    upto, logs = table[:2]
    first = last = edge
    while first and upto[first - 1] < 1.0:
        first -= 1
    while upto[last] < 1.0:
        last += 1
    free = [e for e in range(first, last + 1) if e not in shut]
    sums = np.cumsum(np.exp(logs[free]))
    return free[min(len(free) - 1, int(np.searchsorted(sums, random.random() * sums[-1], side="right")))]


def draw(table: tuple[np.ndarray, ...], texts: list[np.ndarray], seeds: list[int], k: int) -> list[list[tuple]]:
    """For each text, given by its words' first nodes, up to ``k`` tuples of ids, log and inclusion probability."""
    random = [np.random.Generator(np.random.SFC64(s)) for s in seeds]
    paths: list[list[_Path]] = [[] for _ in texts]
    values = [-math.log(r.standard_exponential()) for r in random]
    # What each text does next: nodes to walk from, their words, edges kept before them, and where it branched.
    todo = {i: (roots, np.arange(len(roots)), None, -1) for i, roots in enumerate(texts)}
    for turn in range(k):
        if not todo:
            break
        sizes = np.array([len(x[0]) for x in todo.values()])
        own = np.repeat(np.array([seeds[i] for i in todo], np.uint64) + np.uint64(turn), sizes)
        words = np.concatenate([x[1] for x in todo.values()])
        edges, owner = _walk(table, np.concatenate([x[0] for x in todo.values()]), mix(own) + words.astype(np.uint64))
        words, cuts = words[owner], np.searchsorted(owner, np.concatenate(([0], np.cumsum(sizes))))
        for (i, (_, _, kept, at)), a, b in zip(todo.items(), cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            path = kept or _Path(edges[a:b], words[a:b])
            if kept:
                path.edges, path.words = np.append(path.edges, edges[a:b]), np.append(path.words, words[a:b])
            _bound(path, table[1], values[i], at, random[i])
            paths[i].append(path)
        todo = {i: x for i in todo if (x := _branch(table, texts[i], paths[i], values, i, random[i], turn + 1 < k))}
    return [[(table[4][p.edges], p.log, 1.0 if v == -np.inf else -math.expm1(-math.exp(min(700.0, p.log - v))))
             for p in found] for found, v in zip(paths, values, strict=True)]


def _branch(table: tuple[np.ndarray, ...], roots: np.ndarray, paths: list[_Path], values: list[float], i: int,
            random: np.random.Generator, more: bool) -> tuple | None:
    """Note the value of the best unopened branch of text ``i`` and, if ``more`` are wanted, open it."""
    best = max(paths, key=lambda p: p.bounds.max(initial=-np.inf))
    values[i] = float(best.bounds.max(initial=-np.inf))
    if not more or values[i] == -np.inf:
        return None
    at = int(best.bounds.argmax())
    best.bounds[at] = -np.inf
    shut = best.shut.get(at, {int(best.edges[at])})
    edge, word = _other(int(best.edges[at]), shut, table, random), int(best.words[at])
    new = _Path(np.append(best.edges[:at], edge), best.words[:at + 1])
    new.shut[at] = shut | {edge}
    rest, words = roots[word + 1:], np.arange(word + 1, len(roots))
    if table[3][edge] >= 0:
        rest, words = np.append(table[3][edge], rest), np.append(word, words)
    return rest, words, new, at


def sample_segmentations(docs: DataFrame, model_file: str, k: int = 2, seed: int = 0, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Rows ``doc_id``, ``sample`` from 1, ``ids``, ``log_prob``, ``inclusion`` and ``restored``.

    Each text gets ``k`` distinct segmentations, or all if it has fewer.  The
    draw depends on the id and ``seed`` alone, so reruns and repeated rows
    agree.  ``restored`` tells whether the ids decode to the text; the model's
    space mark reads as a space.  Null and empty texts have one empty
    segmentation.  The model file is read here and sent to the tasks.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = _lattices(model)
        try:
            yield from drawn_from(store, batches)
        finally:
            store.clear()  # the worker lives on, perhaps for other work

    def drawn_from(store: Lattices, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = store.pieces
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                texts = [(t or "").replace("▁", " ") for t in part.column(1).to_pylist()]
                words = [_CHUNK.findall(" " + t) if t else [] for t in texts]
                if len(store.to) > KNOWN_EDGES:
                    store.clear()
                store.add(list(set().union(*words).difference(store.roots)))
                table = store.views()
                roots = [np.array(list(map(store.roots.__getitem__, row)), np.int64) for row in words]
                drawn = draw(table, roots, [x & (2**63 - 1) for x in part.column(2).to_pylist()], k)
                for key, text, found in zip(part.column(0).to_pylist(), texts, drawn, strict=True):
                    for i, (ids, log, share) in enumerate(found):
                        ids = _spelled(ids, pieces)
                        rows.append((key, i + 1, ids, log, share, pieces.decode(ids) == text))
                del table
                keys, numbers, ids, logs, shares, same = zip(*rows, strict=True)
                yield pa.record_batch({
                    "doc_id": pa.array(keys, part.column(0).type), "sample": pa.array(numbers, pa.int32()),
                    "ids": lists(list(ids), pa.int32()), "log_prob": pa.array(logs, pa.float64()),
                    "inclusion": pa.array(shares, pa.float64()), "restored": pa.array(same, pa.bool_())})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(F.col(id_col), F.lit(seed)).alias("start"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(sample, f"doc_id {kind}, sample int, ids array<int>, log_prob double, inclusion double, "
                                   "restored boolean")


def _spelled(ids: np.ndarray, pieces: Pieces) -> np.ndarray:
    """``ids`` with every character that has no piece replaced by the ids of its bytes."""
    if not len(ids) or ids.min() >= 0:
        return ids.astype(np.int32)
    out = [[i] if i >= 0 else [pieces.bytes[b] for b in chr(-1 - i).encode("utf-8", "replace")] for i in ids.tolist()]
    return np.array([i for part in out for i in part], np.int32)


def decoded(ids: Column, model_file: str) -> Column:
    """Text of a column of id arrays; null stays null."""
    with open(model_file, "rb") as file:
        model = file.read()

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        pieces = Pieces(model)
        return pa.array([None if ids is None else pieces.decode(np.array(ids, np.int64)) for ids in rows.to_pylist()], pa.string())

    return decode(ids)
