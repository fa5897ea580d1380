"""Finding licences in text through a positional index of their rarest words."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kedai.llm.license_texts import NOTICES, PHRASES, Template
from kedai.llm.text import ascii_lower, parts, whole_text

# Letters, digits and all signs beyond ASCII make words; any other ASCII character parts them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words of a template that are looked up: its rarest ones.
RARE = 8
# Share of them that must stand where the template has them.
AGREE = 0.5
# Words by which an edited copy may shift a mandatory phrase.
SHIFT = 6
# A place is one long: the template's number above these bits, its first word, which may lie before the text, below.
PLACE_BITS = 40
BEFORE = 1 << 20


def words_of(text: str) -> list[str]:
    return [w for w in re.split(BETWEEN_WORDS, text.lower()) if w]


def _strings(words: Sequence[str]) -> Column:
    return F.array(*[F.lit(w) for w in words]).cast("array<string>")


def document_frequencies(docs: DataFrame, vocabulary: Sequence[str]) -> dict[str, int]:
    """How many of ``docs`` (``words``) hold each word of the vocabulary, which bounds the result."""
    held = F.array_intersect("words", _strings(vocabulary))
    return {r["word"]: r["count"] for r in docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()}


def _rare_positions(words: list[str], frequency: dict[str, int]) -> list[tuple[str, int]]:
    """The template's rarest words with their positions; long words are rarer among equals."""
    ranked = sorted(set(words), key=lambda w: (frequency.get(w, 0), -len(w), w))[:RARE]
    return [(w, i) for i, w in enumerate(words) if w in ranked]


def _key_positions(words: list[str], keys: Sequence[str]) -> list[tuple[list[str], int]]:
    """Where each mandatory phrase stands in the template."""
    found = []
    for key in map(words_of, keys):
        at = next((i for i in range(len(words)) if words[i:i + len(key)] == key), None)
        if at is None:
            raise ValueError(f"the template lacks its phrase {' '.join(key)!r}")
        found.append((key, at))
    return found


def find_licenses(docs: DataFrame, phrases: Sequence[Template] = PHRASES,
                  notices: Sequence[Template] = NOTICES) -> DataFrame:
    """``doc_id, n_words, places``: where licences stand in each whole text.

    A place has the licence's ``label``, its first word's position ``start``, ``named`` for
    one of ``phrases`` and ``score``, the share of the template's rare words that stand in
    order.  Phrases are found wherever they stand, notices also in edited copies.

    Word frequencies over all documents tell each template's rarest words.  Where a text
    holds one, the index says which template would begin where.  Such a place counts if
    enough of the other rare words have the right distance and every mandatory phrase
    stands near its own.  All of it happens beside the text, so nothing is shuffled but
    the frequencies of the templates' words, and work grows with a text's length.

    Null and empty texts have no words and no places.  Every row gives one row; columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    texts = docs.select("doc_id", parts(ascii_lower(whole_text()), BETWEEN_WORDS).alias("words"))
    templates = [(t, words_of(t.text)) for t in (*phrases, *notices)]
    frequency = document_frequencies(texts, sorted({w for _, words in templates for w in words}))

    index: dict[str, list[int]] = {}
    rows = []
    for number, (template, words) in enumerate(templates):
        named = number < len(phrases)
        whole = [words_of(k) for k in template.keys] == [words]
        rare = _rare_positions(words, frequency)
        # A phrase stands wherever its rarest word does, or nowhere.
        for word, at in rare[:1] if whole else rare:
            index.setdefault(word, []).append((number << PLACE_BITS) + BEFORE - at)
        keys = F.array(*[F.struct(_strings(k).alias("words"), F.lit(at).alias("at"))
                         for k, at in _key_positions(words, template.keys)])
        rows.append(F.struct(
            F.lit(template.label).alias("label"), F.lit(named).alias("named"), F.lit(0 if whole else SHIFT).alias("shift"),
            F.array(*[F.struct(F.lit(w).alias("word"), F.lit(at).alias("at")) for w, at in rare]).alias("rare"),
            keys.alias("keys")))
    looked_up = _strings(list(index))
    postings = F.array(*[F.array(*[F.lit(p).cast("long") for p in of]) for of in index.values()])
    known = F.array(*rows)

    words = F.col("words")
    entry = F.transform(words, lambda w, i: F.when(w.isin(*index), F.struct(i.alias("i"), w.alias("w"))))
    begins = F.flatten(F.transform(F.array_compact(entry), lambda hit: F.transform(
        F.get(postings, (F.array_position(looked_up, hit["w"]) - 1).cast("int")), lambda p: p + hit["i"])))
    begins = F.when(F.arrays_overlap(words, looked_up), F.array_distinct(begins)).otherwise(F.array().cast("array<long>"))

    def place(begin: Column) -> Column:
        start = (begin.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) - BEFORE).cast("int")
        return F.struct(F.get(known, F.shiftright(begin, PLACE_BITS).cast("int")).alias("template"), start.alias("start"))

    def agreement(p: Column) -> Column:
        rare = p["template"]["rare"]
        return F.size(F.filter(rare, lambda r: F.get(words, p["start"] + r["at"]) == r["word"])) / F.size(rare)

    def stands(p: Column) -> Column:
        shifts = F.sequence(-p["template"]["shift"], p["template"]["shift"])
        return F.forall(p["template"]["keys"], lambda k: F.exists(shifts, lambda by: F.when(
            p["start"] + k["at"] + by >= 0,
            F.slice(words, p["start"] + k["at"] + by + 1, F.size(k["words"])) == k["words"]).otherwise(False)))

    aligned = F.filter(F.transform("_begins", lambda b: F.struct(place(b).alias("p"), agreement(place(b)).alias("score"))),
                       lambda x: x["score"] >= AGREE)
    found = F.transform(F.filter(aligned, lambda x: stands(x["p"])), lambda x: F.struct(
        x["p"]["template"]["label"].alias("label"), F.greatest(x["p"]["start"], F.lit(0)).cast("long").alias("start"),
        x["p"]["template"]["named"].alias("named"), x["score"].alias("score")))
    return (texts.select("doc_id", "words", begins.alias("_begins"))
            .select("doc_id", F.size("words").cast("long").alias("n_words"), found.alias("places")))
