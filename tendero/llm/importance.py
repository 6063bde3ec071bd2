"""Drawing the documents that read most like a target text collection.

Texts are seen as counts of hashed one- to three-word runs. A run's bucket is worth
the logarithm of its share in the target against its share in the corpus, and a
document's weight is the sum over its runs. With Gumbel noise added, the highest
scores are a sample without replacement in proportion to the exponential weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.decontamination import plain_words
from tendero.llm.ordering import ranked
from tendero.llm.tables import read_corpus, saved

BUCKETS = 10_000
LONGEST_RUN = 3
# Documents with fewer words are never drawn.
LEAST_WORDS = 20
PERCENT = 5
SEED = 42

_NO_ID = (1 << 63) - 1
_KEY = ["lost", "id", "row"]


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance score of every document of the corpus against the benchmark's texts.

    ``(doc_id, n_features, weight, score, rank)``; ``rank`` numbers the drawn
    documents by descending score and is null for the others.
    """
    drawn = draw(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents drawn, with all their columns; rows of one id and text are drawn together."""
    chosen = draw(docs, target, percent).where("rank is not null").select("doc_id", "text_key").distinct()
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.xxhash64("d.text") == F.col("c.text_key"))
    return docs.alias("d").join(chosen.alias("c"), same, "left_semi")


def draw(docs: DataFrame, target: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, text_key, n_words, n_features, weight, score, rank)`` for every row of ``docs``.

    Of the documents with 20 words or more, ``percent`` in 100 are drawn (rounded
    down): those with the highest scores, ties to the smaller id. Only ``doc_id``
    and ``text`` are read. Null and blank texts have no words and weigh 0; a null id
    comes last in ties and draws noise like an empty one. Repeated rows are judged
    one by one. An empty target makes rare runs of the corpus worth more than
    common ones.
    """
    worth = bucket_gains(bucket_counts(docs), bucket_counts(target))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    fields = [f for f in texts.schema.fields if f.name != "text"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    weighed = texts.mapInArrow(
        lambda batches: _weigh(batches, worth), f"{schema}, n_words long, n_features long, weight long"
    )
    name = F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    scored = saved(
        weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(drawn)))).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "importance-scores",
    )
    # Keys differ in all rows and rise from the best document on.
    key = _key(-F.col("score"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)), F.col("row"))
    long_enough = F.col("n_words") >= LEAST_WORDS
    keys = scored.where(long_enough).select(key.alias("key")).select("key.*")
    last = nth_key(keys, keys.count() * percent // 100)
    wins = long_enough & (key <= _key(*last)) if last else F.lit(False)
    winners = ranked(scored.where(wins), F.desc("score"), F.asc_nulls_last("doc_id"), "row")
    others = scored.where(~wins).withColumn("rank", F.lit(None).cast("long"))
    return winners.unionByName(others).drop("row")


def feature_buckets(text: str | None) -> np.ndarray:
    """Bucket of every run of one to three words, repeats included.

    A to Z count as lower case; words are runs of letters, digits and non-ASCII
    characters. The checksum of a run continues that of the run one word shorter.
    """
    words = plain_words(text)
    spaced = [b" " + word for word in words]
    runs = [list(map(crc32, words))]
    for length in range(1, LONGEST_RUN):
        runs.append(list(map(crc32, spaced[length:], runs[-1])))
    return np.fromiter(chain(*runs), np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Runs in each bucket over all texts."""
    counted = texts.select("text").mapInArrow(_count, "bucket int, runs long")
    sums = counted.groupBy("bucket").agg(F.sum("runs").alias("runs")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[sums["bucket"].to_numpy(np.int64)] = sums["runs"].to_numpy(np.int64)
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a run of each bucket adds to a weight, in thousandths."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    shares = ((t + 1) * all_corpus / ((s + 1) * all_target) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(share)) for share in shares], np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            np.add.at(counts, feature_buckets(text.as_py()), 1)
    held = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(counts[held])], ["bucket", "runs"])


def _weigh(batches: Iterator[pa.RecordBatch], worth: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text in batch.column("text"):
            buckets = feature_buckets(text.as_py())
            runs = len(buckets)
            # One word has one run, two have three, and every further one adds three.
            words = runs // 3 + 1 if runs else 0
            found.append((words, runs, int(worth[buckets].sum())))
        columns = [pa.array(values, pa.int64()) for values in (zip(*found, strict=True) if found else ([], [], []))]
        kept = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays(
            [batch.column(name) for name in kept] + columns, [*kept, "n_words", "n_features", "weight"]
        )


def nth_key(keys: DataFrame, wanted: int) -> tuple[int, ...] | None:
    """The ``wanted``-th of distinct keys ``(lost, id, row)`` in ascending order.

    Every task names the median of its remaining keys on either side of the last
    pivot. The median of these medians, weighted by the numbers of keys, is the next
    pivot; it rules out at least a quarter of the keys, so that the number of passes
    grows with the logarithm of the rows and no key leaves its task but the medians.
    """
    if wanted < 1:
        return None
    pivot, skipped, remaining = None, 0, keys
    low = high = None
    while True:
        medians = remaining.mapInPandas(
            lambda batches, pivot=pivot: _medians(batches, pivot), "beyond boolean, size long, lost long, id long, row long"
        ).toPandas()
        upto = int(medians.loc[~medians["beyond"], "size"].sum())
        if pivot and skipped + upto == wanted:
            return pivot
        if skipped + upto < wanted:
            skipped, low = skipped + upto, pivot
        else:
            high = pivot
        side = medians[medians["beyond"] == (low == pivot)].sort_values(_KEY)
        middle = side["size"].cumsum().searchsorted(side["size"].sum() / 2)
        pivot = tuple(int(x) for x in side[_KEY].iloc[middle])
        remaining = keys
        if low:
            remaining = remaining.where(F.struct(*_KEY) > _key(*low))
        if high:
            remaining = remaining.where(F.struct(*_KEY) <= _key(*high))


def _key(*values: Column | int) -> Column:
    parts = [value if isinstance(value, Column) else F.lit(value) for value in values]
    return F.struct(*[part.cast("long").alias(name) for part, name in zip(parts, _KEY, strict=True)])


def _medians(batches: Iterator[pd.DataFrame], pivot: tuple[int, ...] | None) -> Iterator[pd.DataFrame]:
    """Size and median of a task's keys up to the pivot and beyond it."""
    found = pd.concat([pd.DataFrame(columns=_KEY, dtype="int64"), *batches])
    lost, number, row = (found[name].to_numpy(np.int64) for name in _KEY)
    beyond = np.ones(len(found), bool)
    if pivot:
        beyond = (lost > pivot[0]) | (lost == pivot[0]) & (
            (number > pivot[1]) | (number == pivot[1]) & (row > pivot[2])
        )
    for side in (False, True):
        inside = found[beyond == side].sort_values(_KEY)
        if len(inside):
            yield inside.iloc[[(len(inside) - 1) // 2]].assign(beyond=side, size=len(inside))[["beyond", "size", *_KEY]]
