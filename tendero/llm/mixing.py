"""Mixing the sources of a corpus to target weights by weighted sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.tables import free_name, read_corpus, saved

# Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
# Words of the whole mix against those of the corpus, and of a source against its own.
BUDGET = 1.5
MOST_EPOCHS = 2.0
# Odds of documents labelled good or bad, against unlabelled ones.
GOOD_ODDS = 2.0
BAD_ODDS = 0.5
RUN_ROWS = 20_000


def corpus_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all sources takes from every document of the corpus.

    ``(doc_id, size, source_size, target, taken)`` in words: the document's, its
    source's, its source's share of the mix, and the words taken with repeats.
    """
    docs = read_corpus(spark, data_dir).select("doc_id", "source", "text")
    sized = with_sizes(docs, read_corpus(spark, data_dir, "labels"))
    taken = take(saved(sized, "sizes"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The mixed corpus: documents repeated or left out so that sources meet their targets.

    A document taken twice gives two rows. The columns are those of ``docs``.
    """
    # Copies are chosen on narrow rows; a row is known by its id and its text.
    held = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "source", "text")
    chosen = take(saved(with_sizes(held, labels), "sizes"))
    copies = chosen.groupBy("doc_id", "text_key", "source").agg(F.max("copies").alias("copies"))
    text_key, copy = free_name(docs, "text_key"), free_name(docs, "copy")
    wide, few = docs.withColumn(text_key, F.xxhash64("text")).alias("d"), copies.alias("c")
    same = (
        F.col("d.doc_id").eqNullSafe(F.col("c.doc_id"))
        & (F.col(f"d.{text_key}") == F.col("c.text_key"))
        & F.col("d.source").eqNullSafe(F.col("c.source"))
    )
    return (
        wide.join(few, same)
        .where("c.copies > 0")
        .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("c.copies").cast("int"))))
        .select(*[F.col(f"d.`{name}`") for name in docs.columns])
    )


def with_sizes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each document's text by its ``size`` in words and its ``odds`` of being taken.

    Words are runs of anything but blanks, tabs and line ends; a null text has none.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    good = F.when(F.col("quality") == 1, GOOD_ODDS).when(F.col("quality") == 0, BAD_ODDS).otherwise(1.0)
    odds = labels.groupBy("doc_id").agg(F.max("quality").alias("quality")).select("doc_id", good.alias("odds"))
    return docs.withColumn("size", words).drop("text").join(odds, "doc_id", "left").fillna(1.0, ["odds"])


def take(docs: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows of ``(source, size, odds)``.

    A source takes as many whole epochs as its target holds. The rest is a weighted
    sample without replacement: each document draws an exponential key divided by
    its odds, and documents are taken by ascending key up to the word budget, the
    last one if most of it fits. Draws depend on the id alone, so reruns agree.

    The running sum of a source is built from runs of neighbouring keys, each in
    a task of its own, so that a source may hold any part of the corpus.
    """
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")))
    draw = (F.expr("pmod(xxhash64(doc_id, 'mix'), 1L << 52)") + 0.5) / float(1 << 52)
    key = -F.log(draw) / F.col("odds")
    rows = (
        docs.alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("d.*", "source_number", "source_size", "target", "epochs", "budget", "runs")
        .withColumn("key", key)
        .withColumn("run", F.floor((1 - F.exp(-F.col("key"))) * F.col("runs")))
    )
    sums = rows.groupBy("source_number", "run").agg(F.sum("size").alias("run_size"))
    before = F.expr("sum(run_size) over (partition by source_number order by run) - run_size")
    starts = sums.select("source_number", "run", before.alias("start"))
    within = F.expr("sum(size) over (partition by source_number, run order by key, doc_id rows unbounded preceding)")
    ended = rows.withColumn("within", within).join(starts, ["source_number", "run"])
    fits = (F.col("budget") > 0) & (F.col("start") + F.col("within") - F.col("size") / 2 <= F.col("budget"))
    return ended.withColumn("copies", F.col("epochs") + F.when(fits, 1).otherwise(0)).select(
        *docs.columns, "source_size", "target", "copies"
    )


def source_targets(sources: DataFrame) -> DataFrame:
    """Add each source's ``target`` in words and how to reach it.

    ``sources`` has one row per source: ``(source, source_size, rows)``. The budget is
    shared by weight; no source gets more than two epochs, and what it cannot take
    goes to the others by weight. With sources in order of the share at which they
    fill up, the level of the rest follows from running sums.
    """
    weights = F.array(*map(F.lit, WEIGHTS))
    number = F.expr("row_number() over (order by source asc nulls last) - 1")
    sized = sources.withColumn("source_number", number).withColumn(
        "weight", F.element_at(weights, F.expr(f"cast(source_number % {len(WEIGHTS)} as int) + 1"))
    )
    sized = sized.withColumn("cap", F.col("source_size") * MOST_EPOCHS).withColumn("full_at", F.expr("cap / weight"))
    order = "order by full_at, source_number rows"
    levels = sized.withColumn(
        "level",
        F.expr(
            f"({BUDGET} * sum(source_size) over () - (sum(cap) over ({order} unbounded preceding) - cap))"
            f" / sum(weight) over ({order} between current row and unbounded following)"
        ),
    )
    level = F.expr("max(case when level <= full_at then level end) over ()")
    levelled = levels.withColumn("target", F.least("cap", level * F.col("weight")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return (
        levelled.withColumn("epochs", epochs)
        .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumn("runs", F.ceil(F.col("rows") / RUN_ROWS) * 4)
        .select("source", "source_number", "source_size", "target", "epochs", "budget", "runs")
    )
