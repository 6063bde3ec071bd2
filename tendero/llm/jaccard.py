"""Groups of near-duplicate documents by an exact Jaccard join over word shingles.

Two documents are linked when their sets of five-word shingles reach a Jaccard
similarity of 0.8. The join works on a token-group matrix: similar documents form
groups, each group keeps the union of its members' shingles, and a document is
compared with the members of a group only if that union can hold enough of its
shingles.

1. Every document gives a small bitmap of its shingles and its *leading* shingles:
   the rarest fifth, of which two linked documents always share at least one.
2. Each document asks the first document that shares a leading shingle. The links
   found join large families of copies without comparing all their pairs.
3. The families, cut into groups of bounded size, are the columns of the matrix.
   A document asks every group outside its own family that shares a leading
   shingle. A bitmap of the group's union bounds the overlap; groups that pass are
   opened and compared exactly.

All links between families are tested, so the components are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.filters import join_few
from tendero.llm.shingles import shingle_set
from tendero.llm.tables import discard, free_name, read_corpus, saved
from tendero.operators.components import connected_components

SIMILAR_PCT = 80
# Members of one column of the matrix, and documents compared with it in one task.
GROUP_ROWS = 64
ASKING_ROWS = 512
# Rows that one call of a grouped function gets on average.
BATCH_ROWS = 2048
# Shingles remembered as frequent; they only order the leading shingles.
FREQUENT = 100_000
SLICE = 1 << 20
_OTHER_ORDER = np.uint64(0xA5A5A5A5A5A5A5A5)


def document_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate family of every document of the corpus."""
    return near_duplicates(read_corpus(spark, data_dir))


def keep_one_of_each_family(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: the smallest ``doc_id`` of each family stays.

    Different texts under one ``doc_id`` are different documents; only rows with
    the same id and text count as one, known by a 64-bit hash. Rows without an id
    cannot be told apart and all stay.
    """
    key = free_name(docs, "key")
    keyed = docs.where("doc_id is not null").withColumn(key, F.xxhash64("doc_id", "text"))
    families = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"))
    families = families.select(F.col("doc_id").alias(key), "component_id").distinct()
    placed = keyed.select("doc_id", key).join(families, key)
    firsts = placed.groupBy("component_id").agg(F.min(F.struct("doc_id", key)).alias("first")).select(f"first.{key}")
    kept = keyed.join(firsts, key).dropDuplicates([key]).select(docs.columns)
    return kept.unionByName(docs.where("doc_id is null"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``(doc_id, n_shingles, component_id)``.

    ``component_id`` is the smallest ``doc_id`` reachable by links, the document
    itself included. Null and blank texts have no shingles and no links. Rows
    that share a ``doc_id`` share a component. A null ``doc_id`` gives a null
    component. Other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    order = _frequent_shingles(texts)
    profiles = saved(
        texts.mapInPandas(
            lambda batches: _profiles(batches, order),
            "id long, n long, digest binary, kin long, bits binary, leading array<long>",
        ),
        "profiles",
    )
    # Equal sets are one class, compared once, under the smallest id.
    classes = profiles.where("n > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("first_id"))
    members = saved(profiles.select("id", "n", "digest", "kin").join(classes, "digest", "left"), "classes")
    copies = members.where("first_id < id").select("id", F.col("first_id").alias("other"))
    bits = profiles.select("id", "n", "bits")

    shared = _shared_leading(profiles, members)
    first = shared.where("id > low").select("id", F.col("low").alias("grp")).distinct()
    alone = first.select("grp", F.col("grp").alias("id"), F.col("grp").alias("family")).distinct()
    found = _compare(texts, bits, first.withColumn("family", F.col("id")), alone)
    families = saved(connected_components(found), "families")
    asking, groups = _remaining(shared, families)
    found = found.unionAll(_compare(texts, bits, asking, groups)).unionAll(copies)

    components = connected_components(found)
    return (
        profiles.select("id", "n")
        .join(components, "id", "left")
        .select(
            F.col("id").alias("doc_id"),
            F.col("n").alias("n_shingles"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )


def _needed(n: int) -> int:
    """Shingles that a set of ``n`` shares at least with any linked set."""
    return -(-SIMILAR_PCT * n // 100)


def _frequent_shingles(texts: DataFrame) -> np.ndarray:
    """Shingles of many documents, rarest first.

    Each task counts its documents in slices and reports what repeats there.
    The list is only used to sort shingles: any order gives the same links, and
    one that puts widespread passages last gives the fewest comparisons.
    """

    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def flush() -> pd.DataFrame:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= 3
            return pd.DataFrame({"shingle": values[often].view(np.int64), "n": counts[often]})

        for batch in batches:
            for text in batch["text"]:
                held.append(shingle_set(text))
                size += len(held[-1])
                if size >= SLICE:
                    yield flush()
                    held, size = [], 0
        if size:
            yield flush()

    reported = texts.select("text").mapInPandas(repeated, "shingle long, n long")
    counts = saved(reported.groupBy("shingle").agg(F.sum("n").alias("n")), "repeated-shingles")
    # The least count that no more shingles reach than are to be remembered.
    sizes = counts.groupBy("n").agg(F.count("*").alias("shingles")).orderBy(F.desc("n")).toPandas()
    fitting = sizes["n"][sizes["shingles"].cumsum() <= FREQUENT]
    if fitting.empty:
        return np.empty(0, np.uint64)
    top = counts.where(F.col("n") >= int(fitting.min())).toArrow().sort_by([("n", "ascending"), ("shingle", "ascending")])
    return top["shingle"].to_numpy().view(np.uint64)


def _profiles(batches: Iterator[pd.DataFrame], frequent: np.ndarray) -> Iterator[pd.DataFrame]:
    """Size, digest, bitmap and leading shingles of each document."""
    ranks = np.argsort(frequent, kind="stable")
    known = frequent[ranks]
    for batch in batches:
        rows = []
        for text in batch["text"]:
            shingles = shingle_set(text)
            n = len(shingles)
            rank = np.zeros(n, np.int64)
            if len(known) and n:
                at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                rank = np.where(known[at] == shingles, ranks[at] + 1, 0)
            leading = shingles[np.lexsort((shingles, rank))[: n - _needed(n) + 1]]
            digest = xxhash.xxh3_128_digest(shingles.tobytes())
            rows.append((n, digest, _kin(shingles), _bitmap(shingles), leading.view(np.int64)))
        out = pd.DataFrame(rows, columns=["n", "digest", "kin", "bits", "leading"])
        out.insert(0, "id", batch["id"].astype("Int64").array)
        yield out


def _kin(shingles: np.ndarray) -> int:
    """A number that similar sets often share: their first shingles in two random orders."""
    if not len(shingles):
        return 0
    return hash((int(shingles[0]), int((shingles ^ _OTHER_ORDER).min())))


def _bitmap(shingles: np.ndarray) -> bytes:
    """One bit per shingle, in two to four times as many places, by its leading bits."""
    power = max(6, int(len(shingles)).bit_length() + 1)
    bits = np.zeros(1 << power, bool)
    bits[(shingles >> np.uint64(64 - power)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def _folded(bitmap: bytes, size: int) -> np.ndarray:
    """The bitmap with ``size`` bytes, as if built with that many places."""
    if len(bitmap) == size:
        return np.frombuffer(bitmap, np.uint8)
    bits = np.unpackbits(np.frombuffer(bitmap, np.uint8))
    return np.packbits(bits.reshape(size * 8, -1).any(axis=1))


def _shared_leading(profiles: DataFrame, members: DataFrame) -> DataFrame:
    """Leading shingles of more than one class: ``(shingle, id, n, low)``, low the smallest id."""
    leading = profiles.where("id is not null").select("id", F.explode("leading").alias("shingle"))
    spans = leading.groupBy("shingle").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    spans = saved(spans.select("shingle", "low"), "shared-spans")
    first_ids = members.where("id = first_id").groupBy("id").agg(F.max("n").alias("n"), F.max("kin").alias("kin"))
    return saved(join_few(leading, spans, "shingle").join(first_ids, "id"), "shared-shingles")


def _remaining(shared: DataFrame, families: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is still to compare: documents with groups outside their family.

    Families of two or more are cut into groups of about ``GROUP_ROWS``;
    documents without a family are grouped with what looks like them.
    The smaller family asks the larger one.
    """
    sizes = families.groupBy("component_id").agg(F.count("*").alias("size"))
    placed = (
        shared.join(families, "id", "left")
        .join(sizes, "component_id", "left")
        .select(
            "shingle", "id", "n", "kin", F.coalesce("component_id", "id").alias("family"), F.coalesce("size", F.lit(1)).alias("size")
        )
    )
    mixed = placed.groupBy("shingle").agg(F.min("family").alias("a"), F.max("family").alias("b")).where("a < b")
    placed = saved(placed.join(mixed.select("shingle"), "shingle"), "unsettled")
    keys = placed.select("id", "n", "family", "size", "kin").distinct()
    keys = keys.withColumn("kin", F.when(F.col("size") > 1, F.col("family")).otherwise(F.col("kin")))
    counts = keys.groupBy("size", "kin").agg(F.count("*").alias("rows"))
    groups = saved(
        keys.join(counts, ["size", "kin"]).select(
            "id",
            "n",
            "family",
            "size",
            F.xxhash64(
                F.col("size") > 1, "kin", F.expr(f"pmod(xxhash64(id), ceil(rows / {GROUP_ROWS}))")
            ).alias("grp"),
        ),
        "groups",
    )
    columns = (
        placed.select("shingle", "id")
        .join(groups, "id")
        .groupBy("shingle", "grp", "size")
        .agg(
            F.min("n").alias("least"),
            F.max("n").alias("most"),
            F.min("family").alias("first_family"),
            F.max("family").alias("last_family"),
        )
        .withColumnRenamed("size", "grp_size")
    )
    larger = (F.col("size") < F.col("grp_size")) | (
        (F.col("size") == F.col("grp_size")) & ((F.col("size") == 1) | (F.col("family") > F.col("first_family")))
    )
    other = (F.col("first_family") != F.col("family")) | (F.col("last_family") != F.col("family"))
    fits = (F.col("n") * 100 >= F.col("least") * SIMILAR_PCT) & (F.col("most") * 100 >= F.col("n") * SIMILAR_PCT)
    asking = placed.join(columns, "shingle").where(larger & other & fits).select("id", "family", "grp").distinct()
    return asking, groups.select("grp", "id", "family")


def _compare(texts: DataFrame, bits: DataFrame, asking: DataFrame, groups: DataFrame) -> DataFrame:
    """Links ``(id, other)`` between asking documents and members of the groups they ask.

    ``asking`` has ``(id, family, grp)``, ``groups`` ``(grp, id, family)``. One
    link per family met is enough to join the components.
    """
    wanted = asking.select("grp").distinct()
    groups = saved(groups.join(wanted, "grp", "left_semi"), "asked-groups")
    batches = F.expr(f"pmod(xxhash64(grp), {groups.count() // BATCH_ROWS + 1})")
    unions = groups.join(bits, "id").groupBy(batches).applyInPandas(_unions, "grp long, held binary, least long, most long")
    near = asking.join(bits, "id").join(unions, "grp").mapInPandas(_bounded, "id long, family long, grp long")
    near = saved(near, "qualified")

    salts = near.groupBy("grp").agg(F.ceil(F.count("*") / ASKING_ROWS).cast("int").alias("salts"))
    opened = groups.join(salts, "grp").withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
    opened = saved(opened, "opened-groups")
    asked = near.join(salts, "grp").withColumn("salt", F.expr("cast(pmod(xxhash64(id), salts) as int)"))
    ids = saved(near.select("id").unionAll(opened.select("id")).distinct(), "ids-to-open")
    sets = saved(join_few(texts, ids, "id").mapInPandas(_sets, "id long, shingles binary"), "sets")
    batches = F.expr(f"pmod(xxhash64(grp, salt), {(near.count() + opened.count()) // BATCH_ROWS + 1})")
    columns = ["grp", "salt", "id", "family", "shingles"]
    members = opened.join(sets, "id").select(columns).toDF(*columns)
    found = saved(
        asked.join(sets, "id")
        .select(columns)
        .groupBy(batches)
        .cogroup(members.groupBy(batches))
        .applyInPandas(_links, "id long, other long"),
        "found",
    )
    discard(sets, ids, opened, near, groups)
    return found


def _unions(rows: pd.DataFrame) -> pd.DataFrame:
    """For each group, the bitmap of the shingles that any member has, and the sizes of its sets."""
    unions = {}
    for grp, bits in zip(rows["grp"], rows["bits"], strict=True):
        held = unions.get(grp, bits)
        size = min(len(held), len(bits))
        unions[grp] = (_folded(held, size) | _folded(bits, size)).tobytes()
    sizes = rows.groupby("grp")["n"].agg(least="min", most="max").reset_index()
    return pd.DataFrame({"grp": list(unions), "held": list(unions.values())}).merge(sizes, on="grp")


def _bounded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the questions that the group's union can answer.

    A place set by the document but not by the union stands for at least one
    shingle that no member has, so the overlap bound never loses a link.
    """
    for batch in batches:
        keep = []
        columns = [batch[name] for name in ("n", "bits", "held", "least", "most")]
        for n, bits, held, least, most in zip(*columns, strict=True):
            if _needed(least) > n or _needed(n) > most:
                keep.append(False)
                continue
            size = min(len(bits), len(held))
            missing = np.bitwise_count(_folded(bits, size) & ~_folded(held, size)).sum()
            keep.append(missing <= n - _needed(n))
        yield batch.loc[np.array(keep, bool), ["id", "family", "grp"]]


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"id": batch["id"], "shingles": [shingle_set(t).tobytes() for t in batch["text"]]})


def _links(asking: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """Exact comparison of asking documents with the groups that they ask."""
    found = []
    asked = dict(list(asking.groupby(["grp", "salt"], sort=False)))
    for key, group in members.groupby(["grp", "salt"], sort=False):
        if key in asked:
            found += _open(asked[key], group)
    return pd.DataFrame(found, columns=["id", "other"]).astype("int64")


def _open(asking: pd.DataFrame, group: pd.DataFrame) -> list[tuple[int, int]]:
    """Links to one group: a row of the matrix per shingle, a column per member."""
    found = []
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
    union = np.unique(np.concatenate(sets))
    matrix = np.zeros((len(union), len(sets)), np.uint8)
    for column, shingles in enumerate(sets):
        matrix[np.searchsorted(union, shingles), column] = 1
    sizes = np.array(list(map(len, sets)))
    ids, families = group["id"].to_numpy(), group["family"].to_numpy()
    for doc, family, packed in zip(asking["id"], asking["family"], asking["shingles"], strict=True):
        shingles = np.frombuffer(packed, np.uint64)
        at = np.minimum(np.searchsorted(union, shingles), len(union) - 1)
        at = at[union[at] == shingles]
        if len(at) < _needed(len(shingles)):
            continue
        common = matrix[at].sum(axis=0, dtype=np.int64)
        linked = 100 * common >= SIMILAR_PCT * (sizes + len(shingles) - common)
        linked &= families != family
        _, firsts = np.unique(families[linked], return_index=True)
        found += [(doc, other) for other in ids[linked][firsts]]
    return found
