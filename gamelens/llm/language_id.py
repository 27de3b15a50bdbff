"""Language of web pages by Bayesian fusion of what the text, the markup and the address say.

The likelihood of the text comes from byte n-grams, learnt from documents of
known language. The language that the markup declares is right most of the
time. The prior of a page is the mix of languages on its host, smoothed by that
of its address suffix, which is smoothed by that of all pages.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelens.llm.buffers import MIX, add_columns, texts
from gamelens.llm.markup import Page
from gamelens.session import cut_lineage

BITS = 15  # n-grams are hashed into 2**BITS buckets
INFORMATIVE = 60  # n-grams of a text that count as independent evidence, however long it is
TRUST = 0.9  # how often a declared language is right
SMOOTHING = 10.0  # pages' worth of the wider prior that a narrower one starts from
_DECLARED = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?\s*([a-z]{2,3})", re.IGNORECASE)


def trigrams(text: bytes) -> np.ndarray:
    """Buckets of a text's overlapping three bytes."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    return ((data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:]) * MIX >> np.uint64(64 - BITS)).astype(np.int64) \
        if len(data) > 2 else np.zeros(0, np.int64)


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of the documents (text, lang) and the log-probability of each n-gram bucket in each."""
    def count(batches):
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            for lang, text in zip(batch["lang"].to_pylist(), texts(batch)):
                sums.setdefault(lang, np.zeros(1 << BITS, np.int64))
                np.add.at(sums[lang], trigrams(text), 1)
            for lang, n in sums.items():
                own = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own), pa.string()), pa.array(own), pa.array(n[own])],
                                                 names=["lang", "bucket", "n"])

    rows = (docs.where("lang is not null").select(F.lower("lang").alias("lang"), "text")
            .mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(rows["lang"].to_pylist()))
    counts = np.full((len(names), 1 << BITS), 0.5)
    at = {lang: i for i, lang in enumerate(names)}
    counts[np.array([at[x] for x in rows["lang"].to_pylist()], int), rows["bucket"].to_numpy()] += rows["n"].to_numpy()
    return names, np.log(counts / counts.sum(axis=1, keepdims=True))


def identify(pages: DataFrame, names: list[str], table: np.ndarray) -> DataFrame:
    """Replace ``html`` by ``language`` and its ``probability`` for every page (url, html).

    ``table`` is what ``learn_languages`` returns with ``names``. A page without
    text or declaration gets the likeliest language of its host; on a tie the
    first by name. A null or odd address counts as one host. Without any known
    language, both are null.
    """
    if not names:
        return pages.drop("html").withColumns({"language": F.lit(None).cast("string"), "probability": F.lit(None).cast("double")})
    shared = pages.sparkSession.sparkContext.broadcast(table.astype(np.float32))
    host = F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit(""))

    def begin():
        logs, n = shared.value, len(names)

        def work(batch):
            found = []
            for html in batch["html"].to_pylist():
                page = html or ""
                grams = trigrams(" ".join(t for _, t in Page(page).blocks).encode("utf-8", "replace"))
                score = logs[:, grams].sum(axis=1, dtype=float) * min(1.0, INFORMATIVE / max(1, len(grams)))
                declared = _DECLARED.search(page)
                if declared and declared[1].lower() in names and n > 1:
                    score += np.log(np.where(np.array(names) == declared[1].lower(), TRUST, (1 - TRUST) / (n - 1)))
                own = np.exp(score - score.max())
                found.append(own / own.sum())
            return [pa.array(found, pa.list_(pa.float64()))]
        return work

    own = add_columns(pages.withColumn("_host", host), "_own array<double>", begin).drop("html")
    own = cut_lineage(own.withColumn("_suffix", F.regexp_extract("_host", r"([^.]*)$", 1)))
    each = range(len(names))

    def mix(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.array(*[F.sum(F.col("_own")[i]) for i in each]).alias("_sums"))

    def smoothed(sums, prior):
        """Shares of the summed languages, starting from a wider prior."""
        total = F.aggregate(sums, F.lit(0.0), lambda a, x: a + x) + SMOOTHING
        return F.zip_with(sums, prior, lambda n, p: (n + SMOOTHING * p) / total)

    hosts = cut_lineage(mix(own, "_host", "_suffix"))
    suffixes = hosts.groupBy("_suffix").agg(F.array(*[F.sum(F.col("_sums")[i]) for i in each]).alias("_suffix_sums"))
    everywhere = suffixes.agg(F.array(*[F.coalesce(F.sum(F.col("_suffix_sums")[i]), F.lit(0.0)) for i in each])).first()[0]
    even = F.array(*[F.lit((n + 1) / (sum(everywhere) + len(names))) for n in everywhere])
    priors = cut_lineage(hosts.join(suffixes, "_suffix").select(
        "_host", "_sums", smoothed(F.col("_suffix_sums"), even).alias("_wider")))
    # A page's own evidence is taken out of its host's prior, so that it counts once.
    others = F.zip_with("_sums", "_own", lambda n, x: F.greatest(n - x, F.lit(0.0)))
    fused = F.zip_with("_own", smoothed(others, F.col("_wider")), lambda x, p: x * p)
    best = F.array_max("_fused")
    return (own.join(priors, "_host").withColumn("_fused", fused)
            .withColumn("language", F.array(*map(F.lit, names))[(F.array_position("_fused", best) - 1).cast("int")])
            .withColumn("probability", best / F.aggregate("_fused", F.lit(0.0), lambda a, x: a + x))
            .drop("_host", "_suffix", "_own", "_sums", "_wider", "_fused"))
