"""Document fingerprints from the content words that follow common words.

Common words anchor signatures: an anchor and the next content words after it.
They sit all over running text but rarely in menus and boilerplate, so their
set identifies a text and changes little with small edits.  Where they are
missing, as in menus, code and other languages, content words chosen by their
hash take their place, so that no part of a text goes unseen.  Everything here
is a plain column expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendline.llm.staging import staged

#: Common words of English, German, French and Spanish that anchor signatures.
ANCHORS = (
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "from", "has", "have", "in", "is", "it", "not", "of",
    "on", "or", "that", "the", "this", "to", "was", "were", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "im", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "avec", "dans", "du", "est", "et", "la", "le", "les", "par", "pour", "que", "qui", "sur", "un", "une",
    "con", "de", "el", "en", "las", "los", "para", "por", "se", "su", "una", "y",
)


def signatures(text: Column, chain: int = 3) -> Column:
    """Sorted distinct 32-bit signatures: each anchor with the next ``chain`` content words.

    The start of a text is an anchor too.  Among the content words between two
    anchors, the one with the smallest hash of every ``chain`` in a row is an
    anchor, so that signatures cover the whole text.  Letters are compared in lower case; other
    characters separate words.  Null and texts without words have none.
    """
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    # Anchors are glued to the word before them: the array holds content words, some with anchors behind.
    glued = F.regexp_replace(F.concat(F.lit(" "), words, F.lit(" ")), f" ({'|'.join(ANCHORS)})(?= )", "|$1")

    def chosen(w: Column, i: Column) -> Column:
        return F.array_min(F.array(*(F.struct(F.xxhash64(F.get(w, i + n)).alias("hash"), (i + n).alias("i"))
                                     for n in range(chain))))["i"]

    def filled(w: Column, common: Column) -> Column:
        gaps = F.zip_with(common, F.concat(F.slice(common, 2, F.size(w)), F.array(F.size(w))), lambda i, after: F.when(
            after - i > chain, F.transform(F.sequence(i + 1, after - chain), lambda j: chosen(w, j)))
            .otherwise(F.expr("array()").cast("array<int>")))
        return F.array_distinct(F.concat(common, F.flatten(gaps)))

    def chained(w: Column) -> Column:
        common = F.filter(F.sequence(F.lit(0), F.size(w) - 1), lambda i: (i == 0) | F.contains(F.get(w, i), F.lit("|")))
        starts = F.get(F.transform(F.array(common), lambda c: filled(w, c)), F.lit(0))
        return F.array_sort(F.array_distinct(F.transform(starts, lambda i: F.pmod(F.xxhash64(
            F.substring_index(F.get(w, i), "|", -1),
            *(F.substring_index(F.get(w, i + n), "|", 1) for n in range(1, chain + 1))), F.lit(1 << 32)))))

    # The words are bound once as the variable of an outer transform, not evaluated for each signature.
    found = F.get(F.transform(F.array(F.split(F.rtrim(glued), " ")), chained), F.lit(0))
    return F.when(words == "", F.expr("array()").cast("array<bigint>")).otherwise(found)


def fingerprint(found: Column) -> Column:
    """Signatures as text: hexadecimal numbers in order."""
    return F.array_join(F.transform(found, lambda s: F.hex(s)), " ")


def likeness(one: Column, two: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two sets of signatures; two empty sets are alike.

    Sets whose lengths rule out a similarity of ``least`` get 0 without being
    compared.
    """
    small, large = F.least(F.size(one), F.size(two)), F.greatest(F.size(one), F.size(two))
    both = F.size(F.array_intersect(one, two))
    return (F.when(large == 0, 1.0).when(small < large * least, 0.0)
            .otherwise(both / (F.size(one) + F.size(two) - both)))


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``signs``, and with ``next``: text and signatures of the next smaller id.

    After the smallest id comes the largest.  Texts are shuffled once, into
    ranges of ids, and signed there; a range's last row is also sent to the
    next range, which is all that two tasks share.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    cuts, largest = docs.agg(F.percentile_approx("doc_id", shares), F.max("doc_id")).first()
    cuts = F.array(*map(F.lit, sorted(set(cuts or ())))).cast("array<bigint>")
    own = F.coalesce(F.size(F.filter(cuts, lambda c: c < F.col("doc_id"))), F.lit(0))

    def place(part: Column, turn: int) -> Column:
        return F.struct(part.alias("part"), F.lit(turn).alias("turn"), F.lit(False).alias("own"))

    places = F.array_compact(F.array(
        F.struct(own.alias("part"), F.lit(1).alias("turn"), F.lit(True).alias("own")),
        F.when(F.array_contains(cuts, F.col("doc_id")), place(own + 1, 1)),
        F.when(F.col("doc_id").eqNullSafe(F.lit(largest)), place(F.lit(0), 0))))
    rows = docs.select("doc_id", "text", F.explode(places).alias("at")).select("doc_id", "text", "at.*").repartitionById(parts, F.col("part"))
    order = Window.partitionBy("part").orderBy("turn", F.col("doc_id").asc_nulls_first(), F.desc("text"))
    rows = rows.withColumn("signs", signatures(F.col("text"))).select("*", F.lag(F.struct("doc_id", "turn", "text", "signs")).over(order).alias("before"))
    new = F.col("before").isNotNull() & ~(F.col("before.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("before.turn") == F.col("turn")))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    following = F.last(F.when(new, F.struct("before.text", "before.signs")), ignorenulls=True).over(so_far)
    return rows.select("doc_id", "text", "signs", "own", following.alias("next")).where("own").drop("own")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, its edited text and the next one, to see what fingerprints tell apart.

    The next text is that of the next smaller id, the largest after the
    smallest.  The edited text has its second half replaced by as many
    characters from the start of the next text, or all of it.  Ids are whole
    numbers.  A null text reads as empty; a null id counts as one id, smaller
    than all others.  Of rows that share an id, which should not occur, the
    smallest text is the next of others, and each row is compared.
    """
    rows = with_next(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")))
    n = F.length("text").cast("long")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.left("text", (n - half).cast("int")), F.left("next.text", half))
    pairs = rows.select("doc_id", n.alias("n_chars"), "signs", edited.alias("edited"), F.col("next.signs").alias("next_signs"))
    pairs = pairs.withColumn("edited_signs", signatures(F.col("edited")))
    return pairs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("signs")).alias("fingerprint"),
        fingerprint(F.col("edited_signs")).alias("edited_fingerprint"),
        likeness(F.col("signs"), F.col("edited_signs")).alias("near_edited"),
        likeness(F.col("signs"), F.col("next_signs")).alias("near_next"))


def similar_texts(docs: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Texts whose signature sets have a Jaccard similarity of ``least`` or more.

    Returns ``members`` (``doc_id``, ``class_id``: the smallest id with the same
    set) and ``pairs`` (``a`` < ``b``, two classes, and their ``likeness``).
    Texts without signatures are in no class.

    Sets are partitioned by length, so that a set can only match within its
    partition or the next.  There it is looked up under its rarest signatures
    only: as many as it must share one of with any match.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), signatures(F.col(text_col)).alias("signs")).where(F.size("signs") > 0)
    signed = staged(found.withColumn("digest", F.sha2(fingerprint(F.col("signs")), 256)), "signed-texts")
    classes = signed.groupBy("digest").agg(F.min("doc_id").alias("class_id"), F.first("signs").alias("signs"))
    classes = staged(classes, "signature-classes")
    size = F.size("signs")
    width = -math.log(least) if least < 1 else 1.0
    each = classes.select("class_id", size.alias("n"), F.floor(F.log(size) / width * (1 - 1e-9)).cast("int").alias("part"), F.explode("signs").alias("sign"))
    often = each.groupBy("sign").agg(F.count("sign").alias("times"))
    rarest = Window.partitionBy("class_id").orderBy("times", "sign")
    kept = (each.join(often, "sign").withColumn("place", F.row_number().over(rarest))
            .where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1).where("times > 1")
            .select("class_id", "n", "part", "sign"))
    ahead = kept.withColumn("part", F.explode(F.array("part", F.col("part") + 1)))
    near = F.least("x.n", "y.n") >= F.greatest("x.n", "y.n") * least - 1e-9
    pairs = (ahead.alias("x").join(kept.alias("y"), ["sign", "part"]).where(near & (F.col("x.class_id") != F.col("y.class_id")))
             .select(F.least("x.class_id", "y.class_id").alias("a"), F.greatest("x.class_id", "y.class_id").alias("b")).distinct())
    sets = classes.select("class_id", "signs")
    alike = (pairs.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "two"), "b")
             .select("a", "b", likeness(F.col("one"), F.col("two"), least).alias("likeness")).where(F.col("likeness") >= least))
    return signed.join(classes.select("digest", "class_id"), "digest").select("doc_id", "class_id"), alike
