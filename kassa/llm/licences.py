"""Recognise licence texts by a digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, spelling and the copyright line, but
not in their words. The canonical form drops those differences, and its digest is looked up among
the digests of known licences: a hash join of whole texts, without reading them word by word. A
document is looked up as a whole, by paragraph (between empty lines) and by line, so that a notice
at the end of an article is found too. A licence of several paragraphs is found where all of them
stand in a row, below a title or inside a longer text. Everything is built from Spark's own functions.

Null texts and texts without words match nothing. A licence found several times in a document gives
one row; repeated documents repeat their rows only if they have different ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.tables import read_table

# Licence texts and the notices that stand for them, as published, without their copyright lines.
LICENCES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at\n\nhttp://www.apache.org/licenses/LICENSE-2.0\n\nUnless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
}


def _full_texts() -> Iterator[tuple[str, str]]:
    """(licence, text) of the files in licence_texts, named by licence and, after _, by wording. Texts
    with a preface or an appendix are also known without them, as copies often leave them out."""
    for file in sorted(files("kassa.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        text, name = file.read_text("utf-8"), file.name.removesuffix(".txt").split("_")[0]
        yield name, text
        terms = re.split(r"(?m)^.*END OF TERMS AND CONDITIONS", text)[0]
        terms = re.sub(r"(?s)\A.{,600}?Everyone is permitted to copy.*?\n\s*\n", "", terms)
        if terms != text:
            yield name, terms


for _name, _text in _full_texts():
    LICENCES.setdefault(_name, []).append(_text)

# Spellings that licence guidelines treat as the same word, after case and punctuation are gone.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sub license": "sublicense",
             "non commercial": "noncommercial", "non infringement": "noninfringement",
             "copyright owner": "copyright holder", "merchantibility": "merchantability",
             "https": "http"}


def canonical(text: Column) -> Column:
    """Lower-case words with one space between them, line by line, without the numbers of list items;
    copyright lines are empty."""
    lines = F.regexp_replace(F.lower(text), 
                             r"(?m)^[^\p{L}\n]*(copyright\s*(\(c\)|©|\d)|\(c\)|©)[^\n]*$", "")
    lines = F.regexp_replace(lines, r"(?m)^[^\p{L}\p{N}\n]*+\d{1,2}[.)][ \t]++(?=\p{L})", "")
    words = F.regexp_replace(lines, r"[^\p{L}\p{N}\n]++", " ")
    for spelling, word in SPELLINGS.items():
        words = F.replace(words, F.lit(spelling), F.lit(word))
    return words


def _digest(words: Column) -> Column:
    return F.sha2(F.trim(words), 256)


def _one_line(words: Column | str) -> Column:
    return F.regexp_replace(words, r"\s++", " ")


def _paragraphs(words: Column | str) -> Column:
    """The paragraphs that have words, each in one line."""
    return F.filter(F.transform(F.split(words, r"\n ?\n"), lambda p: F.trim(_one_line(p))),
                    lambda p: p != "")


def known_digests(spark: SparkSession) -> DataFrame:
    """(digest, licence, known, place, places) of every known text as a whole and, if it has several
    paragraphs, of each of them: which text it is of, its place there and how many there are."""
    texts = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text"))
                      for name, own in LICENCES.items() for text in own])
    words = spark.range(1).select(F.posexplode(texts).alias("known", "one")).select(
        "known", "one.licence", canonical(F.col("one.text")).alias("words"))
    kinds = F.array(F.array(F.trim(_one_line("words"))), _paragraphs("words"))
    return (words.select("known", "licence", F.posexplode(kinds).alias("split", "parts"))
            .where("split = 0 or size(parts) > 1")
            .select((F.col("known") * 2 + F.col("split")).alias("known"), "licence",
                    F.size("parts").alias("places"), F.posexplode("parts").alias("place", "part"))
            .select(_digest(F.col("part")).alias("digest"), "licence", "known", "place", "places"))


def find_licences(docs: DataFrame) -> DataFrame:
    """(doc_id, licence, whole) for each licence a document holds; whole: it is all of the text."""
    def unit(part: Column, at: Column, whole: bool = False) -> Column:
        return F.struct(part.alias("part"), at.alias("at"), F.lit(whole).alias("whole"))

    # Only paragraphs have a number; the document and its lines are looked up by themselves.
    alone = F.lit(None).cast("int")
    lines = docs.select("doc_id", canonical(F.col("text")).alias("words"))
    parts = lines.select("doc_id", F.xxhash64("words").alias("text"), F.explode(F.concat(
        F.array(unit(_one_line("words"), alone, True)),
        F.transform(_paragraphs("words"), lambda p, place: unit(p, place)),
        F.transform(F.split("words", r"\n"), lambda p: unit(p, alone)))).alias("p"))
    spoken = parts.select("doc_id", "text", "p.*").where("trim(part) <> ''")
    found = (spoken.withColumn("digest", _digest(F.col("part")))
             .join(F.broadcast(known_digests(docs.sparkSession)), "digest")
             .where("places = 1 or at is not null"))
    in_a_row = (found.groupBy("doc_id", "text", "licence", "known", "places",
                              (F.col("at") - F.col("place")).alias("first"))
                .agg(F.max("whole").alias("whole"), F.collect_set("place").alias("seen"))
                .where("size(seen) = places"))
    return in_a_row.groupBy("doc_id", "licence").agg(F.max("whole").alias("whole"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences in all documents."""
    return find_licences(read_table(spark, tables_dir, "documents"))
