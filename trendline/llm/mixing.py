"""Mix sources to target weights by systematic sampling.

A document's expected copies are its source's target over its source's size.
Within a source the documents, smallest first, lay their expected copies end to
end on a line that starts at one random offset; a document is emitted once for
every whole number its stretch crosses.  In this order each document makes up
for what a slightly smaller one took too much or too little, which keeps the
words taken within the largest document's size of the target.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.llm.ranking import numbered

#: Word of a text: a run of anything but the space and the characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shared_targets(sizes: list[int], weights: list[float], limit: float = 3.0) -> list[float]:
    """Split the sum of ``sizes`` by weight, no target above ``limit`` times its source's size.

    What a full source cannot take is shared among the others by weight, until
    no target is above its limit.
    """
    targets, free, left = [0.0] * len(sizes), list(range(len(sizes))), float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        full = [i for i in free if left * weights[i] > limit * sizes[i] * total]
        if not full:
            for i in free:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = limit * sizes[i]
        left -= sum(targets[i] for i in full)
        free = [i for i in free if i not in full]
    return targets


def mix(docs: DataFrame, weight: Callable[[int], float], limit: float = 3.0, seed: int = 0, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source", keep: tuple[str, ...] = ()) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``size`` in words, ``source_size``, ``target``, ``copies`` and the columns ``keep``.

    ``weight(i)`` is the weight of the i-th source by code point, null last.
    One size per source reaches the driver.  A document is taken at most
    ``limit`` times, rounded up.  Null and empty texts have size 0; a source
    with nothing else has target 0 and is not taken.  Repeated rows count
    each for themselves.  The same seed gives the same mix.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                       n_words(F.col(text_col)).alias("size"), *keep)
    ranked = numbered(rows, "source", [F.col("size"), F.xxhash64("doc_id"), F.col("doc_id")], "place")
    found = ranked.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    targets = shared_targets(sizes, [weight(i) for i in range(len(found))], limit)
    plan = []
    for r, target in zip(found, targets, strict=True):
        ratio = min(limit, target / r["size"]) if r["size"] else 0.0
        start = random.Random(f"{seed}:{r['source']}").random()
        plan.append((r["source"], r["size"], target, Decimal(f"{ratio:.15f}"), Decimal(f"{start:.15f}")))
    kinds = f"source {rows.schema['source'].dataType.simpleString()}, source_size long, target double, " \
            "ratio decimal(17,15), start decimal(17,15)"
    plan = docs.sparkSession.createDataFrame(plan, kinds)

    def crossed(place: Column) -> Column:
        return F.floor(place.cast("decimal(18,0)") * F.col("ratio") + F.col("start"))

    copies = crossed(F.col("place")) - crossed(F.col("place") - 1)
    return (ranked.alias("r").join(F.broadcast(plan.alias("p")), F.col("r.source").eqNullSafe(F.col("p.source")))
            .select("doc_id", "r.source", "size", "source_size", "target", copies.cast("int").alias("copies"), *keep))
