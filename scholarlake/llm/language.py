"""The language of web pages from their text, markup and address.

Each source of evidence changes the odds of every language: the likelihood of
the visible text under letter statistics counted over all labelled documents,
the language the markup declares (pages often declare a wrong one, so its worth
is measured), and what other pages of the same host are written in. Few pages
say little about a host, so its share of languages leans on that of its domain,
which leans on its address suffix, and that on all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarlake.session import checkpointed, reads

# Trigrams of bytes are hashed to this many counters for each language.
BUCKETS = 1 << 14
# Trigrams overlap and repeat each other; this share of them counts as evidence.
INDEPENDENT = 0.2
# Pages by which a host, domain or suffix counts as much as the level above it.
SMOOTHING = 5.0
COUNT_BYTES = 1 << 20
_HIDDEN = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.S | re.I)
_DECLARED = r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})"
# In place of a missing host, domain or suffix.
NOWHERE = ""


def trigrams(text: str) -> np.ndarray:
    """Counter numbers of a text's byte trigrams, in lower case."""
    data = np.frombuffer(text.lower().encode(), np.uint8).astype(np.int64)
    if len(data) < 3:
        return np.empty(0, np.int64)
    return (data[:-2] * 961 + data[1:-1] * 31 + data[2:] * 7919) % BUCKETS


def letter_statistics(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-likelihood of each trigram counter in each of them.

    Counted over all documents that name their language; every task sends one
    sum per language and counter.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for at in range(0, len(text), COUNT_BYTES):
                    total += np.bincount(trigrams(text[at:at + COUNT_BYTES + 2]), minlength=BUCKETS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict(
                {"lang": [lang] * len(used), "bucket": used.astype(np.int32), "n": total[used]})

    rows = (documents.select("text", F.lower("lang").alias("lang"))
            .where("text is not null and lang is not null")
            .mapInArrow(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[np.searchsorted(languages, rows["lang"]), rows["bucket"]] += rows["n"]
    return languages, np.log(counts / counts.sum(1, keepdims=True))


def _text_evidence(pages: DataFrame, likelihood: np.ndarray) -> DataFrame:
    """``pages`` with ``text_odds``: the chance of each language from visible text alone."""
    shared = pages.sparkSession.sparkContext.broadcast(likelihood)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for html in batch["html"].to_pylist():
                seen = np.bincount(trigrams(_HIDDEN.sub(" ", html or "")), minlength=BUCKETS)
                used = np.flatnonzero(seen)
                score = INDEPENDENT * (shared.value[:, used] @ seen[used])
                chance = np.exp(score - score.max())
                found.append(chance / chance.sum())
            columns = [batch[c] for c in ("page_id", "host", "declared")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(found, pa.list_(pa.float64()))],
                names=["page_id", "host", "declared", "text_odds"])

    return pages.select("page_id", "host", "declared", "html").mapInArrow(
        run, "page_id long, host string, declared string, text_odds array<double>")


def _summed(column: str, n: int) -> Column:
    return F.array(*[F.sum(F.col(column)[i]) for i in range(n)])


def _leaning(own: Column, above: Column) -> Column:
    """Language shares from a level's own pages and those of the level above it."""
    total = F.aggregate(own, F.lit(0.0), lambda a, b: a + b) + SMOOTHING
    return F.zip_with(own, above, lambda a, b: (a + SMOOTHING * b) / total)


def _host_shares(evidence: DataFrame, n: int) -> DataFrame:
    """(host, pages, above): summed text odds of each host, and the shares it leans on."""
    hosts = checkpointed(evidence.groupBy("host").agg(_summed("text_odds", n).alias("pages"))
                         .withColumn("domain", F.substring_index("host", ".", -2))
                         .withColumn("suffix", F.substring_index("host", ".", -1)))
    every = [x or 0.0 for x in hosts.agg(_summed("pages", n).alias("pages")).first()["pages"]]
    total = sum(every) + n
    top = F.array(*[F.lit((x + 1) / total) for x in every])
    suffixes = checkpointed(hosts.groupBy("suffix").agg(_summed("pages", n).alias("s"))
                            .select("suffix", _leaning(F.col("s"), top).alias("from_suffix")))
    domains = checkpointed(
        hosts.groupBy("domain", "suffix").agg(_summed("pages", n).alias("d"))
        .join(suffixes, "suffix").select("domain", _leaning(F.col("d"), F.col("from_suffix")).alias("above")))
    return checkpointed(hosts.join(domains, "domain").select("host", "pages", "above"))


def page_languages(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """(page_id, lang, chance, declared, host) for every row of ``pages``.

    ``documents`` with ``text`` and ``lang`` teach the letter statistics. A page's
    own text is taken out of its host's sum, so that it does not count twice.
    Null pages, and addresses without a host, are judged by the evidence that is
    left. Ties go to the first language by name. Repeated rows each get a row,
    other columns are ignored, and an empty table gives an empty result. Without
    any labelled document, ``lang`` and ``chance`` are null.
    """
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), _DECLARED, 1))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit(NOWHERE)), r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select(F.col("page_id").cast("long"), "html", host.alias("host"), declared.alias("declared"))
    languages, likelihood = letter_statistics(documents)
    n = len(languages)
    if not n:
        return rows.select("page_id", F.lit(None).cast("string").alias("lang"),
                           F.lit(None).cast("double").alias("chance"), "declared", "host")
    evidence = checkpointed(_text_evidence(rows, likelihood))
    # How often pages in each language declare each known one, another one, or none.
    said = F.when(F.col("declared").isin(languages) | (F.col("declared") == ""), F.col("declared")).otherwise("?")
    table = {r["said"]: r["n"] for r in evidence.groupBy(said.alias("said")).agg(
        _summed("text_odds", n).alias("n")).collect()}
    totals = [sum(row[i] for row in table.values()) + len(table) for i in range(n)]
    worth = F.array(*[F.lit(1.0)] * n)
    for value, row in table.items():
        worth = F.when(said == value, F.array(*[F.lit((x + 1) / t) for x, t in zip(row, totals)])).otherwise(worth)
    others = F.zip_with("pages", "text_odds", lambda a, b: F.greatest(a - b, F.lit(0.0)))
    weights = F.zip_with(F.zip_with("text_odds", worth, lambda a, b: (a + 1e-12) * b),
                         _leaning(others, F.col("above")), lambda a, b: a * b)
    joined = evidence.join(_host_shares(evidence, n), "host").withColumn("weights", weights)
    best = F.array_max("weights")
    return joined.select(
        "page_id",
        F.element_at(F.array(*map(F.lit, languages)), F.array_position("weights", best).cast("int")).alias("lang"),
        (best / F.aggregate("weights", F.lit(0.0), lambda a, b: a + b)).alias("chance"), "declared", "host")


@reads("pages", "documents")
def languages_of_pages(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """The language of every web page, with letter statistics from the whole corpus."""
    return page_languages(pages, documents)
