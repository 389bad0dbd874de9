"""Find known licences by the digest of their normalised text.

Case, punctuation, line breaks, copyright lines, holders' names and variant
spellings differ between copies of one licence.  A text is brought to one form
without them and looked up by its digest, whole; so is each of its lines, as
notices such as "Released under the MIT License" stand on a line of their own.

The known texts are data: ``license_texts`` holds one full text per licence,
``license_names.tsv`` the names by which notices call the licences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that mean the same, as they read after normalising: variant, standard.
SPELLINGS = (
    ("licence", "license"), ("sub license", "sublicense"), ("non commercial", "noncommercial"), ("per cent", "percent"),
    ("copyright owner", "copyright holder"), ("organisation", "organization"), ("favour", "favor"), ("fulfil ", "fulfill "),
    ("https", "http"),
)

#: Passages of full texts that name a holder, number a clause or give an old address: pattern, standard.
PASSAGES = (
    (r"\bneither the names? of .{1,150}? may be used to endorse", "neither name may be used to endorse"),
    (r"\bprovided by .{1,150}? as is\b", "provided by the copyright holders as is"),
    (r"\bin no event shall .{1,150}? be liable\b", "in no event shall the copyright holders be liable"),
    (r"\b[1-3a-c] (?=redistributions (?:of|in) |neither name )", ""),
    (r"\b(?:59 temple pl|51 franklin st|675 mass ave).{1,80}? usa\b", "address"),
)

#: A line that states a copyright, unless the word goes on a sentence of a licence, such as "copyright notice".
STATEMENT = (
    r"^copyright (?!(?:also|and|are|as|convention|disclaimer|doctrines|holders?|if|in|including|interest|laws?|license|like|line|"
    r"may|more|notices?|on|or|ownership|patent|permission|protection|representations|resulting|statement|then|those|treaty|under|"
    r"you|the (?:library|licenses|software))\b)")
#: Where a notice begins behind the holder's name, or ends before another.
NOTICE = (
    r"(?<!\b(?:is|are)) (?=all rights reserved\b|(?:licensed|released|distributed|published|available) under |"
    r"this \w+ is (?:licensed|released|distributed|published|available) |permission (?:is hereby|to use)|"
    r"redistribution and use |spdx license identifier )|(?<=\ball rights reserved) ")

#: What a notice may say first, as in "This work is licensed under".
SUBJECT = r"^(?:this|the) \w+ is (?=(?:licensed|released|distributed|published|available) under )"
#: How notices go on, before the name of a licence.
OPENINGS = (*(f"{verb} under {terms}{article}" for verb in ("licensed", "released", "distributed", "published", "available")
              for terms in ("", "the terms of ") for article in ("", "the ", "a ")), "license ", "spdx license identifier ")


def _read() -> tuple[tuple[tuple[str, str], ...], tuple[tuple[str, str], ...]]:
    """Licence id and full text, MIT first, and licence id and name."""
    data = files(__package__)
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in data.joinpath("license_texts").iterdir()}
    names = data.joinpath("license_names.tsv").read_text("utf-8").splitlines()[1:]
    return (tuple(sorted(texts.items(), key=lambda x: (x[0] != "MIT", x[0]))),
            tuple((n.split("\t")[0], n.split("\t")[1]) for n in names))


_TEXTS, NAMES = _read()
#: Licence id and known text, full texts first, then notices that are more than an opening and a name.
KNOWN = (
    *_TEXTS,
    ("all-rights-reserved", "All rights reserved."),
    ("Apache-2.0", '''Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.'''),
    ("MPL-2.0", '''This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.'''),
)


def _versions(license: str, text: str) -> Iterator[str]:
    """``text`` as it is passed on: without its appendix or preamble, or under a title."""
    yield text
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    yield from (terms, terms + end) if end else ()
    yield max(re.split(r"\n=+\n", text), key=len)
    if 500 < len(text) < 2500:
        for title in ("", *(f"{the}{name}\n" for i, name in NAMES if i == license for the in ("", "The "))):
            yield from (f"{title}{text}", f"{title}All rights reserved.\n{text}")


def normal_lines(text: Column) -> Column:
    """Lines of ``text`` in one form: lower-case words with single spaces, without empty lines and copyright statements.

    What follows the holder's name, such as "All rights reserved", counts as a
    line of its own.
    """
    plain = F.replace(F.replace(F.lower(text), F.lit("(c)"), F.lit(" copyright ")), F.lit("©"), F.lit(" copyright "))
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    for variant, standard in SPELLINGS:
        plain = F.replace(plain, F.lit(variant), F.lit(standard))
    lines = F.transform(F.split(plain, "\n"), lambda x: F.trim(x))
    notices = F.transform(lines, lambda x: F.when(x.rlike(STATEMENT), F.slice(F.split(x, NOTICE), 2, 1 << 30)).otherwise(F.array(x)))
    return F.filter(F.flatten(notices), lambda x: x != "")


def whole_form(lines: Column) -> Column:
    """``lines`` as one text, whose PASSAGES read alike whoever holds the copyright."""
    def alike(text: Column) -> Column:
        out = text
        for pattern, standard in PASSAGES:
            out = F.regexp_replace(out, pattern, standard)
        return F.when(F.contains(text, F.lit("liable")), out).otherwise(text)

    # The text is bound once as the variable of a transform, not joined for each pattern.
    return F.get(F.transform(F.array(F.array_join(lines, " ")), alike), F.lit(0))


def find_licenses(docs: DataFrame, known: tuple[tuple[str, str], ...] = KNOWN, id_col: str = "doc_id",
                  text_col: str = "text", names: tuple[tuple[str, str], ...] = NAMES) -> DataFrame:
    """``doc_id``, ``line``, ``license`` and ``digest`` of every known text in ``docs``.

    ``line`` is 0 where the whole text is a known one, else the number of the
    line among those that count, from 1.  Lines of a text that is known as a
    whole are not reported.  Null and empty texts hold nothing; repeated rows
    are all reported.  Known are the texts of ``known`` and each of OPENINGS
    before each of ``names``; their digests are broadcast.
    """
    spark = docs.sparkSession
    texts = spark.createDataFrame([(i, t) for i, text in known for t in dict.fromkeys(_versions(i, text))],
                                  "license string, text string")
    notices = (spark.createDataFrame(list(names), "license string, name string")
               .select("license", F.array_join(normal_lines(F.col("name")), " ").alias("name"))
               .select("license", F.explode(F.split(F.lit("|".join(OPENINGS)), r"\|")).alias("opening"), "name")
               .select("license", F.concat("opening", "name").alias("text")))
    table = (texts.select("license", whole_form(normal_lines(F.col("text"))).alias("text")).unionByName(notices)
             .groupBy(_key("text").alias("key")).agg(F.min("license").alias("license")))
    lines = docs.select(F.col(id_col).alias("doc_id"), normal_lines(F.col(text_col)).alias("lines"))
    lines = lines.withColumn("whole", whole_form(F.col("lines")))
    named = lines.withColumn("key", _key("whole")).join(F.broadcast(table), "key", "left")
    single = F.col("license").isNotNull() | (F.size("lines") <= 1)
    found = named.select("doc_id", F.posexplode(F.when(single, F.array("whole")).otherwise(F.concat(F.array("whole"), "lines")))
                         .alias("line", "text"))
    return (found.withColumn("key", _key("text")).join(F.broadcast(table), "key")
            .select("doc_id", "line", "license", F.sha2("text", 256).alias("digest")))


def _key(text: str) -> Column:
    """Digest under which the text in column ``text`` is looked up."""
    return F.sha2(F.regexp_replace(text, SUBJECT, ""), 256)
