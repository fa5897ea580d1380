"""Which sources of a language write differently from each other, and by which words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kedai.llm.text import ascii_lower, parts, whole_text
from kedai.session import materialize

# Terms are runs of letters; signs beyond ASCII count as letters.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SMOOTHING = 5
# Shares are counted in billionths.
UNIT = 1_000_000_000
# Shares, of terms in sources, that one task compares at a time.
CELLS = 2_000_000
# A term is its digest; ``spelling`` tells terms apart that share one, and is empty for all others.
TERM = ["digest", "spelling"]


def _term_rows(texts: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """``lang, source, term, digest, first``: each term once as ``first`` for its document, then all occurrences."""
    return (texts.select("lang", "source", parts(ascii_lower(F.col("text")), BETWEEN_TERMS).alias("_terms"))
            .select("lang", "source", F.posexplode(F.array(F.array_distinct("_terms"), "_terms")).alias("_all", "_terms"))
            .select("lang", "source", (F.col("_all") == 0).alias("first"), F.explode("_terms").alias("term"))
            .withColumn("digest", digest(F.col("term"))))


def _counted(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy("lang", "source", *by).agg(F.count_if("first").alias("docs"), F.count_if(~F.col("first")).alias("n"))


def term_counts(texts: DataFrame, min_docs: int, digest: Callable[[Column], Column]) -> tuple[DataFrame, DataFrame]:
    """How often each source uses the terms that ``min_docs`` documents of its language hold, and their spelling.

    Only digests are shuffled with the counts.  The smallest and largest term of a digest
    differ if several share it; these few are counted again by their text.
    """
    by_digest = materialize(_counted(_term_rows(texts, digest), "digest"), "digest-counts")

    def kept(counts: DataFrame, *key: str) -> DataFrame:
        return (counts.groupBy("lang", *key).agg(F.sum("docs").alias("_docs")).where(F.col("_docs") >= min_docs)
                .select("lang", *key))

    # A shared digest has at least the documents of each of its terms, so this loses none.
    frequent = kept(by_digest, "digest").select("digest").distinct()
    spelled = _term_rows(texts, digest).where("first").select("digest", "term").distinct()
    names = materialize(spelled.join(frequent, "digest", "left_semi").groupBy("digest")
                        .agg(F.min("term").alias("term"), F.max("term").alias("_last")), "digest-terms")
    shared = names.where(F.col("term") != F.col("_last")).select("digest")
    counts = by_digest.withColumn("spelling", F.lit(""))
    names = names.withColumn("spelling", F.lit(""))
    if not shared.isEmpty():
        again = materialize(_counted(_term_rows(texts, digest).join(shared, "digest", "left_semi"), "digest", "term")
                            .withColumnRenamed("term", "spelling"), "split-digests")
        counts = counts.join(shared, "digest", "left_anti").unionByName(again)
        names = names.join(shared, "digest", "left_anti").unionByName(
            again.select("digest", "spelling", F.col("spelling").alias("term")).distinct(), allowMissingColumns=True)
    counts = counts.join(kept(counts, *TERM), ["lang", *TERM], "left_semi")
    return materialize(counts.select("lang", "source", *TERM, "n"), "term-counts"), names.select(*TERM, "term")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + the whole billionths that ``n`` smoothed occurrences make of all; null in a language without terms."""
    exact = "decimal(38,0)"
    above = ((n + SMOOTHING).cast(exact) * F.lit(UNIT)).cast(exact)
    below = F.nullif((total + SMOOTHING * terms).cast(exact), F.lit(0).cast(exact))
    return 1 + F.call_function("div", above, below)


def _distances(cells: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Sum of differences between each two sources over the terms in ``cells``; absent ones have the source's ``base``."""
    names = sources["source"].to_numpy()
    term = cells.groupby(TERM, sort=False).ngroup().to_numpy()
    shares = np.tile(sources["base"].fillna(0).to_numpy(np.int64), (int(term.max(initial=-1)) + 1, 1))
    shares[term, pd.Index(names).get_indexer(cells["source"])] = cells["p"]
    value = np.array([np.abs(shares - shares[:, [i]]).sum(axis=0) for i in range(len(names))])
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": sources["lang"].iloc[0], "source": names[one], "item": names[other],
                         "value": value[one, other]})


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50,
                      digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """``lang, source, part, item, value, rank``: how far each source is from the others of its language.

    Part ``pair`` ranks the other sources by the summed difference in the terms' shares.
    Part ``term`` ranks the ``top`` terms that a source uses more than its language does.
    A share is smoothed and counted in billionths, exactly.  Terms are those that
    ``min_docs`` documents of the language hold.  Ties rank by the item's bytes.

    Null text, ``lang`` and ``source`` are read as empty; a source without any term still
    has its pairs, and a language without terms has pairs of value 0.  Repeated rows
    count as documents of their own.  An empty table gives no rows.
    """
    texts = docs.select(*[whole_text(c).alias(c) for c in ("lang", "source", "text")])
    counts, names = term_counts(texts, min_docs, digest)

    whole = counts.groupBy("lang", *TERM).agg(F.sum("n").alias("n"))
    langs = whole.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
               .join(langs, "lang", "left").na.fill(0, ["total", "terms"]))
    sources = materialize(sources.select("lang", "source", "total", "terms", "lang_total",
                                         _share(F.lit(0), F.col("total"), F.col("terms")).alias("base")), "sources")
    cells = counts.join(sources, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))

    # Terms are dealt to as many tasks as the language's table of shares needs.
    sizes = sources.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) * F.max("terms") / CELLS).alias("_n"))
    sizes = sizes.select("lang", F.greatest("_n", F.lit(1)).cast("int").alias("_n"))
    dealt = (cells.select("lang", "source", *TERM, "p").join(sizes, "lang")
             .withColumn("deal", F.pmod(F.xxhash64(*TERM), "_n")).drop("_n"))
    everywhere = (sources.select("lang", "source", "base").join(sizes, "lang")
                  .withColumn("deal", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n").cast("long") - 1))).drop("_n"))
    pairs = (dealt.groupBy("lang", "deal").cogroup(everywhere.groupBy("lang", "deal"))
             .applyInPandas(_distances, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    q = whole.join(langs, "lang").select("lang", *TERM, _share(F.col("n"), F.col("lang_total"), F.col("terms")).alias("q"))
    above = (cells.where("n > 0").join(q, ["lang", *TERM]).where("p > q")
             .select("lang", "source", *TERM, (F.col("p") - F.col("q")).alias("value")))
    # Ranks by value alone keep all ties, so only what can be reported gets its text back.
    of_source = Window.partitionBy("lang", "source")
    best = above.withColumn("_rank", F.rank().over(of_source.orderBy(F.desc("value")))).where(F.col("_rank") <= top)
    terms = best.join(names, TERM).select("lang", "source", F.col("term").alias("item"), "value")
    ranked = F.row_number().over(of_source.orderBy(F.desc("value"), "item"))
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return (pairs.withColumn("rank", ranked).select(*columns("pair")).unionByName(
        terms.withColumn("rank", ranked).where(F.col("rank") <= top).select(*columns("term"))))
