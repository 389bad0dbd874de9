"""Token files: frequency-ranked ids in a byte-aligned code with separate control bytes.

A folder holds ``ranks`` (the tokens by falling frequency) and ``tokens``, one
file per range of document ids.  A file is a row of records, ascending by id:

    1 byte    1 if the id is null, else 0
    8 bytes   id
    4 bytes   number of tokens n
    n/4 bytes control: two bits a token, its length in bytes less one
    the tokens' ranks, 1 to 4 bytes each
    1 byte    line feed

All numbers are little-endian.  Frequent tokens have small ranks, so most take
one byte.  Readers look up four lengths at once for each control byte.
"""

from __future__ import annotations

import os
import string
import struct
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendline.llm.staging import staged

#: Tokens a file should hold, about 64 MB of ranks.
FILE_TOKENS = 32_000_000
#: Words whose tokens a task keeps at hand.
KNOWN_WORDS = 1_000_000
#: Capitals whose lower case is several characters or depends on their neighbours.
_CONTEXT = frozenset("\u0130\u03a3")
#: Null mark, id and number of tokens that each record begins with.
_HEAD = "<BqI"
#: The four lengths that each control byte stands for.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


@cache
def word_encoder(tokenizer: str) -> Callable[[list[str]], list[bytes]]:
    """Function from texts to their token ids as unsigned 32-bit integers.

    ``tokenizer`` is the JSON text of a tokenizer that drops white space,
    reads A-Z as a-z and parts letters and digits from punctuation, so that a
    text's ids are those of its words in a row.  Each word is encoded once
    while it is remembered, many of them as one text; its closing punctuation
    is looked up apart.  Special tokens are told by their case, so texts that
    may hold one keep theirs.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    from tokenizers import Tokenizer, pre_tokenizers

    model, known = Tokenizer.from_str(tokenizer), {}
    # Words of letters only need no patterns to clean and part them, which take longer than merging them.
    spaced = Tokenizer.from_str(tokenizer)
    spaced.normalizer = None
    spaced.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    vocabulary, suffix = model.get_vocab(), getattr(model.model, "end_of_word_suffix", None)
    last = np.zeros(1 + max(vocabulary.values()), bool)  # tokens that end a run of letters
    last[[i for t, i in vocabulary.items() if suffix and t.endswith(suffix)]] = True
    special = [t.content.encode().lower() for t in model.get_added_tokens_decoder().values()]
    closing = bytes(c for c in string.punctuation.encode() if not any(c in t for t in special))

    def split(text: str) -> list[bytes]:
        raw = text.encode()
        low = raw.lower()
        return (raw if any(t in low for t in special) else low).replace(b"\n", b" ").split(b" ")

    def learn(new: list[bytes]) -> None:
        if not new:
            return
        texts = b" ".join(new).decode().split(" ")
        for plain in (True, False):
            chosen = [t.isalpha() == plain for t in texts]
            words, parts = list(compress(new, chosen)), list(compress(texts, chosen))
            for at in range(0, len(words), 1000):
                part = parts[at:at + 1000]
                text = " ".join(part)
                simple = plain and not _CONTEXT.intersection(text) and unicodedata.is_normalized("NFC", text)
                use, text = (spaced, text.lower()) if simple else (model, text)
                ids = np.array(use.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
                cuts = np.flatnonzero(last[ids]) + 1
                if len(cuts) != len(part) or not plain:  # some word is several, or none
                    offsets = model.encode(text, add_special_tokens=False).offsets
                    cuts = np.searchsorted(np.array([a for a, _ in offsets]), np.cumsum([len(t) + 1 for t in part]))
                cuts, ids = (4 * cuts).tolist(), ids.tobytes()
                known.update(zip(words[at:at + 1000], map(ids.__getitem__, map(slice, [0, *cuts[:-1]], cuts)), strict=True))

    def encode(texts: list[str]) -> list[bytes]:
        rows = [split(t) for t in texts]
        if len(known) > KNOWN_WORDS:
            known.clear()
        new, closed = set(), []
        for word in set().union(*rows).difference(known):
            bare = word.rstrip(closing)
            if len(bare) < len(word) and bare[-1:].isalnum():
                closed.append((word, bare, word[len(bare):]))
                new.update(closed[-1][1:])
            else:
                new.add(word)
        learn(list(new.difference(known)))
        known.update([(word, known[bare] + known[end]) for word, bare, end in closed])
        return [b"".join(map(known.__getitem__, words)) for words in rows]

    return encode


def pack(ranks: np.ndarray) -> bytes:
    """Control bytes and data bytes of ``ranks``."""
    if not len(ranks):
        return b""
    lengths = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes() + data[np.arange(4) < lengths[:, None]].tobytes()


def unpack(data: np.ndarray, n: int) -> tuple[np.ndarray, int]:
    """The first ``n`` ranks coded in ``data``, and the bytes they take."""
    head = -(-n // 4)
    lengths = _LENGTHS[data[:head]].reshape(-1)[:n]
    ends = head + np.cumsum(lengths)
    size = int(ends[-1]) if n else 0
    starts = ends - lengths
    ranks = np.zeros(n, np.uint32)
    for i in range(int(lengths.max()) if n else 0):
        wide = np.flatnonzero(lengths > i)
        ranks[wide] |= data[starts[wide] + i].astype(np.uint32) << np.uint32(8 * i)
    return ranks, size


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode every text of ``docs``, append ``end_id`` and write the files of ``folder``.

    A null text reads as empty and holds the end token only.  Rows with a null
    id come first; rows that share an id all stay, ordered by their tokens.
    The tokenizer file is read here and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    tail = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, press, total = word_encoder(tokenizer), zstandard.ZstdCompressor(level=1), np.zeros(1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [x + tail for x in words([t or "" for t in part.column(1).to_pylist()])]
                found = np.bincount(np.frombuffer(b"".join(ids), "<u4"), minlength=len(total))
                found[:len(total)] += total
                total = found
                yield pa.record_batch({"doc_id": part.column(0), "n": pa.array([len(x) // 4 for x in ids], pa.int64()),
                                       "ids": pa.array([press.compress(x) for x in ids], pa.binary()),
                                       "counts": pa.nulls(len(ids), pa.binary())})
        yield pa.record_batch({"doc_id": pa.array([None], pa.int64()), "n": pa.array([0], pa.int64()), "ids": pa.array([b""]),
                               "counts": pa.array([total.astype("<i8").tobytes()])})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.column(0).to_pylist():
                total = np.frombuffer(x, "<i8")
                seen = np.flatnonzero(total)
                yield pa.record_batch({"id": pa.array(seen, pa.int64()), "n": pa.array(total[seen], pa.int64())})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # Beside the documents there is one row for each task, with how often it saw each token.
    staged_rows = staged(rows.mapInArrow(encode, "doc_id long, n long, ids binary, counts binary"), "token-ids")
    encoded = staged_rows.where("counts is null").drop("counts")
    ranked = (staged_rows.select("counts").where("counts is not null").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "id").toArrow())  # at most the vocabulary
    ids = ranked["id"].to_numpy().astype(np.uint32)
    rank = np.zeros(int(ids.max()) + 1 if len(ids) else 1, np.uint32)
    rank[ids] = np.arange(len(ids))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, n, x in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                out.append(struct.pack(_HEAD, key is None, key or 0, n) + pack(rank[np.frombuffer(zstandard.decompress(x), "<u4")]))
            yield pa.record_batch({"record": pa.array(out, pa.binary())})

    spark = docs.sparkSession
    spark.createDataFrame([(ids.tobytes(),)], "ids binary").write.parquet(f"{folder}/ranks")
    files = 1 + (encoded.agg(F.sum("n")).first()[0] or 0) // FILE_TOKENS
    tasks = max(files, int(spark.conf.get("spark.sql.shuffle.partitions")))
    (encoded.repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id", "ids").mapInArrow(write, "record binary")
     .select(F.col("record").cast("string")).write.option("lineSep", "\n").text(f"{folder}/tokens"))


def read_tokens(spark: SparkSession, folder: str, ids: bool = True) -> DataFrame:
    """Every document of ``folder``: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids``.

    ``start`` counts the tokens of all documents before it; ``ids_crc32`` is
    the checksum of the ids as little-endian unsigned 32-bit integers.
    """
    tokens = np.frombuffer(spark.read.parquet(f"{folder}/ranks").first()["ids"], np.uint32)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data, at, start, rows = np.frombuffer(content.as_buffer(), np.uint8), 0, 0, []
                while at < len(data):
                    null, key, n = struct.unpack_from(_HEAD, data, at)
                    ranks, size = unpack(data[at + struct.calcsize(_HEAD):], n)
                    found = tokens[ranks].astype("<u4").tobytes()
                    rows.append((path, None if null else key, start, n, zlib.crc32(found), found if ids else None))
                    at, start = at + struct.calcsize(_HEAD) + size + 1, start + n
                    if len(rows) == 1000 or at == len(data):
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                        rows = []

    names = ["path", "doc_id", "start", "n_tokens", "ids_crc32", "ids"]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    files = spark.read.format("binaryFile").load(f"{folder}/tokens/part-*").select("path", "content")
    found = files.mapInArrow(read, "path string, doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
    found = staged(found if ids else found.drop("ids"), "token-index")
    before = Window.orderBy(F.length("path"), "path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (found.groupBy("path").agg(F.sum("n_tokens").alias("n"))  # one row per file
               .select("path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return (found.join(F.broadcast(offsets), "path").withColumn("start", F.col("start") + F.col("before"))
            .drop("path", "before"))
