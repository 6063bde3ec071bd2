"""Finding and removing benchmark passages in training documents.

Every shard of training documents (the rows of one batch in a task) gets an
FM-index, in which all ten-word windows of the benchmark items are searched at
once. Words that no benchmark item has cannot be part of an occurrence, so the
index holds only the stretches of benchmark words that are long enough to match.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.phrase_index import PhraseIndex
from tendero.llm.tables import free_name, read_corpus

WINDOW = 10
# Benchmark text that one search holds in memory; a larger benchmark takes more passes.
PASS_BYTES = 16_000_000
# Text that one index covers; its index takes about 25 times as much memory while it is built.
SHARD_BYTES = 4_000_000

# Words are runs of letters, digits and non-ASCII bytes.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in every document of the corpus.

    ``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)``; the digest
    is over the sorted item ids, joined by commas.
    """
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    found = find_passages(docs, read_corpus(spark, data_dir, "benchmark"), "spans", "items", "n_words")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def remove_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents with every benchmark passage cut out of the text.

    Clean documents come back unchanged. ``n_chars``, if there is one, follows
    the new text.
    """
    spans, found_items, n_words = (free_name(docs, x) for x in ("spans", "items", "n_words"))
    found = find_passages(docs, items, spans, found_items, n_words)
    hit = F.size(spans) > 0
    text = F.when(hit, _without("text", spans)).otherwise(F.col("text"))
    cut = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cut = cut.withColumn("n_chars", F.when(hit, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def find_passages(docs: DataFrame, items: DataFrame, spans: str, found_items: str, n_words: str) -> DataFrame:
    """Add three columns: hit word ranges, benchmark items found, number of words.

    An item ``(item_id, text)`` occurs where ten consecutive words of it occur; an
    item of fewer words must occur whole, and one without words never occurs.
    Ranges are ``(start, stop)`` in words, merged where they touch, in text order.
    Items are distinct and sorted as strings. Null texts have no words. Rows are
    judged one by one, so repeated ids do no harm.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = int(size // PASS_BYTES) + 1
    empty = docs.withColumns(
        {
            spans: F.lit(None).cast("array<struct<start:bigint,stop:bigint>>"),
            found_items: F.lit(None).cast("array<string>"),
            n_words: F.lit(None).cast("bigint"),
        }
    )
    schema = empty.schema

    def one_pass(found: DataFrame, number: int) -> DataFrame:
        part = items.where(f"pmod(xxhash64(item_id, text), {passes}) = {number}")
        search = docs.sparkSession.sparkContext.broadcast(_Phrases(part.select("item_id", "text").collect()))
        return found.mapInArrow(lambda batches: _search(batches, search.value, spans, found_items, n_words), schema)

    return reduce(one_pass, range(passes), empty)


class _Phrases:
    """Numbered benchmark words and the windows to search, by their length."""

    def __init__(self, items: list[tuple[str, str]]):
        self.numbers: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in plain_words(text)]
            width = min(WINDOW, len(words))
            for start in range(len(words) - width + 1 if width else 0):
                windows[tuple(words[start : start + width])].add(str(item))
        lengths = sorted({len(w) for w in windows})
        grouped = {n: [w for w in windows if len(w) == n] for n in lengths}
        self.windows = {n: np.array(ws) for n, ws in grouped.items()}
        self.items = {n: [windows[w] for w in ws] for n, ws in grouped.items()}


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words of a text, without punctuation."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()


def _search(
    batches: Iterator[pa.RecordBatch], phrases: _Phrases, spans: str, found_items: str, n_words: str
) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in _shards(whole):
            hits = _hits(batch.column("text").to_pylist(), phrases)
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            before = zip(columns[spans].to_pylist(), columns[found_items].to_pylist(), strict=True)
            merged = [
                (_merged([(s["start"], s["stop"]) for s in old or []] + new), sorted({*(names or []), *more}))
                for (old, names), (_, new, more) in zip(before, hits, strict=True)
            ]
            values = [[{"start": a, "stop": b} for a, b in x] for x, _ in merged]
            columns[spans] = pa.array(values, columns[spans].type)
            columns[found_items] = pa.array([x for _, x in merged], columns[found_items].type)
            columns[n_words] = pa.array([n for n, _, _ in hits], pa.int64())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _shards(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that an index covers a bounded amount of text."""
    start = size = 0
    for row, text in enumerate(batch.column("text")):
        size += len(text.as_buffer() or b"") if text.is_valid else 0
        if size >= SHARD_BYTES:
            yield batch.slice(start, row + 1 - start)
            start, size = row + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def _hits(texts: list[str | None], phrases: _Phrases) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
    """Per text: number of words, merged hit ranges, items found."""
    number, parts, places, lengths = phrases.numbers.get, [], [], []
    shortest = min(phrases.windows, default=0)
    for doc, text in enumerate(texts):
        words = plain_words(text)
        lengths.append(len(words))
        numbers = np.fromiter((number(w, 0) for w in words), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], numbers > 0, [0]])))
        for start, stop in edges.reshape(-1, 2):
            if shortest and stop - start >= shortest:
                parts += [numbers[start:stop], [0]]
                places.append((doc, start, stop - start + 1))
    ranges, items = defaultdict(list), defaultdict(set)
    if parts:
        index = PhraseIndex(np.concatenate(parts))
        docs, starts, sizes = np.array(places).T
        offsets = np.cumsum(sizes) - sizes
        for width, windows in phrases.windows.items():
            which, at = index.find(windows)
            part = np.searchsorted(offsets, at, side="right") - 1
            begins = starts[part] + at - offsets[part]
            for doc, window, begin in zip(docs[part].tolist(), which.tolist(), begins.tolist(), strict=True):
                ranges[doc].append((begin, begin + width))
                items[doc] |= phrases.items[width][window]
    return [(n, _merged(ranges[doc]), items[doc]) for doc, n in enumerate(lengths)]


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def _without(text: str, spans: str) -> F.Column:
    """The text without the given word ranges; the words beside a cut stay apart."""

    @F.pandas_udf("string")
    def cut(texts, ranges):
        return texts.combine(ranges, lambda t, r: cut_words(t, [(s["start"], s["stop"]) for s in r]))

    return cut(text, spans)


def cut_words(text: str | None, ranges: list[tuple[int, int]]) -> str | None:
    """Remove the words of each range and what stands between them."""
    if not text or not ranges:
        return text
    data = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in _WORD.finditer(data)]
    kept, done = [], 0
    for start, stop in ranges:
        kept.append(data[done : places[start][0]])
        done = places[stop - 1][1]
    return b"".join([*kept, data[done:]]).decode("utf-8", "surrogatepass")
