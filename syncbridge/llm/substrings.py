"""Removing long strings that occur more than once anywhere in the documents.

The starts of all 200-byte strings are sorted into buckets without sorting them
all. In each string the 64-byte gram with the least identifier is its anchor. Equal strings
have equal anchors, so only strings whose anchors fall into one bucket can be
equal, and neighbouring strings mostly share an anchor and stand for each other:

1. Anchors are counted. A bucket of one settles all of its strings: none repeats.
2. In the other buckets, runs of neighbouring strings are sorted by the identifier of
   the whole run. Runs found twice are settled: all their strings repeat.
3. What is left are the edges of repeats. There each string gets an identifier of its own.

An identifier for 2h bytes is made of two for h bytes, the second taken h bytes
further on, so each step reuses what the one before has found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncbridge.llm.shingles import mixed, text_bytes

LENGTH = 200
GRAM = 64
# Bytes looked at together; positions within them must fit into the low bits of an anchor's key.
CHUNK = 1 << 20
# The filters of anchors found twice and of those with different runs have this many
# bits each (16 MB), whatever the input. Anchors let through wrongly cost time and change nothing.
FILTER_BITS = 27
# Runs of one bucket that are held in memory; the strings of larger buckets are counted by Spark.
BUCKET_RUNS = 50_000

_FACTOR = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(6).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOW = np.uint64(CHUNK - 1)


def _doubled(found: np.ndarray, size: int, length: int) -> np.ndarray:
    """From identifiers of ``size`` bytes at each position those of ``length`` bytes; the last step may overlap."""
    while size < length:
        step = min(size, length - size)
        found = found[:max(0, len(found) - step)] * np.uint64(pow(_FACTOR, size, 1 << 64)) + found[step:]
        size += step
    return found


def _runs(text: np.ndarray, borders: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of string starts that share an anchor: first and last start, anchor and identifier of the run."""
    for begin in range(0, len(text), CHUNK - LENGTH + 1):
        part = text[begin:begin + CHUNK]
        if len(part) < LENGTH:
            return
        grams = _doubled(_BYTES[part], 1, GRAM)
        strings = mixed(_doubled(grams, GRAM, LENGTH))
        anchors = mixed(grams)
        least, size = (anchors & ~_LOW) | np.arange(len(anchors), dtype=np.uint64), 1
        while size < LENGTH - GRAM + 1:
            step = min(size, LENGTH - GRAM + 1 - size)
            least, size = np.minimum(least[:-step], least[step:]), size + step
        starts = np.arange(begin, begin + len(strings))
        inside = starts + LENGTH <= borders[np.searchsorted(borders, starts, side="right").clip(max=len(borders) - 1)]
        changes = np.append(True, least[1:] != least[:-1])
        first = np.flatnonzero(inside & (changes | ~np.append(False, inside[:-1])))
        last = np.flatnonzero(inside & (np.append(changes[1:], True) | ~np.append(inside[1:], False)))
        whole = mixed(strings[first] * np.uint64(_FACTOR) + strings[last] + (last - first).astype(np.uint64))
        yield first + begin, last + begin, anchors[(least[first] & _LOW).astype(np.int64)].view(np.int64), whole.view(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, anchors, runs in _runs(*text_bytes(batch.column(0))):
            yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(runs)], names=["anchor", "run"])


def _edges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of every stretch of true values."""
    steps = np.diff(np.concatenate(([0], mask.astype(np.int8), [0])))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1) - 1


OUT = pa.schema([("id", pa.int64()), ("first", pa.int64()), ("last", pa.int64()), ("string", pa.int64())])


def _judge(rows: pa.Table, wide: bool) -> pa.RecordBatch:
    """Which strings repeat, for whole buckets sorted by anchor and run; for part of a wide bucket, all its strings instead."""
    anchor, run, ids, first, last = (rows[name].to_numpy() for name in ("anchor", "run", "id", "first", "last"))
    fresh = np.append(True, (anchor[1:] != anchor[:-1]) | (run[1:] != run[:-1]))
    group = np.cumsum(fresh) - 1
    twice = np.bincount(group)[group] > 1
    # One run of each kind speaks for all; it matters where a bucket has several kinds.
    kinds = np.flatnonzero(fresh)  # its text comes first
    buckets = np.cumsum(np.append(True, anchor[kinds][1:] != anchor[kinds][:-1])) - 1
    open_kinds = kinds[np.bincount(buckets)[buckets] > 1]
    if wide:  # a kind without its text has been here before, or is the only one of its bucket
        open_kinds = kinds[rows["text"].take(kinds).is_valid().to_numpy()]
    elif len(open_kinds):  # a bucket without a lone run is settled
        alone = np.isin(anchor[open_kinds], anchor[open_kinds[~twice[open_kinds]]])
        open_kinds = open_kinds[alone]
    out = [(ids[twice], first[twice], last[twice], None)]
    if len(open_kinds):
        text, borders = text_bytes(pa.concat_arrays(rows["text"].take(open_kinds).chunks))
        strings = mixed(_doubled(_BYTES[text], 1, LENGTH)).view(np.int64)
        counts = last[open_kinds] - first[open_kinds] + 1
        owner = np.repeat(np.arange(len(open_kinds)), counts)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        found = strings[borders[owner] + offset]
        start = first[open_kinds][owner] + offset
        if wide:
            out.append((ids[open_kinds][owner], start, start, found))
        else:
            _, back, count = np.unique(found, return_inverse=True, return_counts=True)
            repeated = (count[back] > 1) & ~twice[open_kinds][owner]
            a, b = _edges(np.insert(repeated, np.cumsum(counts)[:-1], False))  # a gap between runs
            gaps = np.arange(len(counts)).repeat(np.append(counts[:-1] + 1, counts[-1]))
            out.append((ids[open_kinds][owner][a - gaps[a]], start[a - gaps[a]], start[b - gaps[b]], None))
    return pa.concat_batches([pa.RecordBatch.from_arrays(
        [pa.array(a), pa.array(b), pa.array(c), pa.nulls(len(a), pa.int64()) if d is None else pa.array(d)], schema=OUT)
        for a, b, c, d in out])


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feed whole buckets to :func:`_judge`, and buckets that are too large piece by piece."""
    held, wide = None, None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        while held.num_rows:
            anchor, run = held["anchor"].to_numpy(), held["run"].to_numpy()
            if wide is not None:
                own = int(np.searchsorted(anchor, wide, side="right"))
                if own < held.num_rows:  # the wide bucket ends here
                    if own:
                        yield _judge(held.slice(0, own), True)
                    held, wide = held.slice(own), None
                    continue
            ends = int(np.searchsorted(anchor, anchor[-1]))
            if wide is None and ends:
                yield _judge(held.slice(0, ends), False)
                held = held.slice(ends)
                continue
            if held.num_rows <= BUCKET_RUNS:
                break
            wide = anchor[-1]
            kind = int(np.searchsorted(run, run[-1]))
            cut = kind or held.num_rows - 2  # of one kind, two stay behind to show that it repeats
            yield _judge(held.slice(0, cut), True)
            held = held.slice(cut)
            if not kind:
                break
    if held is not None and held.num_rows:
        yield _judge(held, wide is not None)


def repeated_strings(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ranges of byte positions (``id``, ``first``, ``last``) at which strings of 200 bytes start that also start elsewhere."""
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.where(F.octet_length("text") >= LENGTH)
    bit = F.shiftrightunsigned("anchor", 64 - FILTER_BITS)
    counted = (texts.select("text").mapInArrow(_anchors, "anchor bigint, run bigint").groupBy("anchor")
               .agg(F.count("*").alias("count"), F.min("run").alias("low"), F.max("run").alias("high")).where("count > 1"))
    flag = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit.bitwiseAND(63).cast("int"))
    words = counted.groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(flag).alias("repeated"), F.coalesce(F.bit_or(F.when(F.col("low") != F.col("high"), flag)), F.lit(0)).alias("mixed")).toArrow()
    filters = np.zeros((2, 1 << FILTER_BITS - 6), np.uint64)
    for known, name in zip(filters, ("repeated", "mixed")):
        known[words["word"].to_numpy()] = words[name].to_numpy().view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, mixed_runs = shared.value
        sent: set[int] = set()  # equal runs need their text once

        def passes(known: np.ndarray, anchor: np.ndarray) -> np.ndarray:
            bits = anchor.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            return (known[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)

        for batch in batches:
            text, borders = text_bytes(batch.column(1))
            ids, data = batch.column(0).to_numpy(zero_copy_only=False), text.tobytes()
            for first, last, anchor, run in _runs(text, borders):
                chosen = np.flatnonzero(passes(repeated, anchor))
                first, last, anchor, run = first[chosen], last[chosen], anchor[chosen], run[chosen]
                strings = [None] * len(run)
                for i in np.flatnonzero(passes(mixed_runs, anchor)).tolist():
                    if (kind := int(run[i])) not in sent:
                        sent.add(kind)
                        strings[i] = data[first[i]:last[i] + LENGTH]
                owner = np.searchsorted(borders, first, side="right") - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchor), pa.array(run), pa.array(ids[owner]), pa.array(first - borders[owner]), pa.array(last - borders[owner]),
                    pa.array(strings, pa.binary())],
                    names=["anchor", "run", "id", "first", "last", "text"])

    runs = texts.mapInArrow(candidates, "anchor bigint, run bigint, id bigint, first bigint, last bigint, text binary")
    judged = (runs.repartition("anchor").sortWithinPartitions("anchor", "run", F.col("text").isNull())
              .mapInArrow(_judged, "id bigint, first bigint, last bigint, string bigint").checkpoint())
    single = judged.where("string is not null")
    often = single.groupBy("string").count().where("count > 1").select("string")
    return judged.where("string is null").drop("string").unionByName(single.join(often, "string").drop("string"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column("text"), batch.column("ranges")):
            data = (text.as_py() or "").encode()
            edge = np.zeros(len(data) + 1, np.int32)
            if ranges.is_valid and len(ranges):
                ends = ranges.values.flatten()
                np.add.at(edge, ends[0].to_numpy(), 1)
                np.subtract.at(edge, ends[1].to_numpy() + LENGTH, 1)
            starts, stops = _edges(np.cumsum(edge[:-1]) > 0)
            kept, at = [], 0
            for start, stop in zip(starts.tolist(), stops.tolist()):
                kept.append(data[at:start])
                at = stop + 1
            left = b"".join([*kept, data[at:]])
            rows.append((len(data), len(data) - len(left), len(starts), hashlib.sha256(left).hexdigest()))
        columns = list(zip(*rows)) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *[pa.array(values, pa.int64()) for values in columns[:3]], pa.array(columns[3], pa.string())],
            names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeats_report(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its bytes, how many lie in repeated strings, in how many stretches, and the digest of the rest.

    Texts are taken as UTF-8 bytes; a null text is empty. A string counts as
    repeated if it also starts anywhere else, in the same document too. Ids must
    be unique integers; nothing is removed from a row without one.
    """
    ranges = (repeated_strings(docs, id_col=id_col, text_col=text_col).groupBy("id")
              .agg(F.collect_list(F.struct("first", "last")).alias("ranges")))
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return (texts.join(ranges, "id", "left").select("id", "text", "ranges")
            .mapInArrow(_cut, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
            .withColumnRenamed("id", id_col))
