"""SimHash fingerprints of documents and the groups that small bit distances link.

Fingerprints within ``distance`` bits are found by the general pigeonhole
principle.  The 64 bits are cut into partitions with thresholds that add up to
``distance - partitions + 1``; two fingerprints within the distance then lie
within the threshold in at least one partition.  Correlated bits share a
partition, so the others tell documents apart well, and the thresholds are the
cheapest by dynamic programming over the estimated numbers of candidates.
A partition with threshold -1 is never probed.

Each distinct fingerprint is looked up once, however many documents have it.
Fingerprints that agree on a probed partition, but for its allowed bits, meet in
a bucket, where a search from neighbour to neighbour verifies the full distance
and returns links that connect the bucket's groups, not all pairs.

Defined results: a document without words has fingerprint zero and links like
any other; null texts are empty; rows without an id get a fingerprint, but no
component; rows that repeat an id count as one document for each fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklake.llm.texts import from_texts
from ranklake.operators.graph import connected_components
from ranklake.session import stash

BITS = 64
#: Distinct fingerprints of one bucket that a task searches at once; larger buckets are cut into pairs of blocks.
BUCKET_ROWS = 20_000
#: Cost of verifying a candidate pair, as a multiple of writing and sorting one key.
CANDIDATE_COST = 5.0


def fingerprint(text: bytes, words: int) -> int:
    """The SimHash of a text's word shingles: each bit is the majority of the shingles' XXH64 bits."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    starts = np.cumsum(lengths + 1) - lengths - 1
    ends = (starts + lengths)[words - 1 :].tolist() or [len(joined)]
    hash_of = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    for first in range(0, len(ends), 1 << 16):
        spans = zip(starts[first : first + (1 << 16)].tolist(), ends[first : first + (1 << 16)])
        hashes = np.array([hash_of(joined[a:b], 42) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """``id_col`` and ``simhash``, the signed 64-bit fingerprint, of every row."""

    def compute(texts: list[bytes]) -> tuple[np.ndarray]:
        return (np.array([fingerprint(text, words) for text in texts], np.uint64).view(np.int64),)

    return from_texts(docs, [id_col], text_col, "simhash bigint", compute)


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bit i and bit j, over all rows of ``prints``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = np.zeros((BITS, BITS))
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False), ">i8")
            bits = np.unpackbits(values.view(np.uint8)).reshape(-1, BITS).astype(np.float32)
            together += bits.T @ bits
            yield pa.RecordBatch.from_arrays([pa.array([-1]), pa.array([batch.num_rows])], ["cell", "n"])
        cells = together.astype(np.int64).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(cells.size)), pa.array(cells)], ["cell", "n"])

    cells = prints.select("simhash").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n"))
    totals = {row[0]: row[1] for row in cells.collect()}  # one row for each pair of bits
    return totals.get(-1, 0), np.array([totals.get(i, 0) for i in range(BITS * BITS)], float).reshape(BITS, BITS)


def group_bits(correlation: np.ndarray, partitions: int) -> list[list[int]]:
    """Cuts the bits into equal partitions, each grown from a bit by its most correlated free bits."""
    free, groups = set(range(len(correlation))), []
    for left in range(partitions, 0, -1):
        group = [max(sorted(free), key=lambda bit: correlation[bit, sorted(free)].sum())]
        free.discard(group[0])
        for _ in range((len(free) + 1) // left - 1):
            best = max(sorted(free), key=lambda bit: correlation[bit, group].sum())
            group.append(best)
            free.discard(best)
        groups.append(sorted(group))
    return groups


def share_within(differ: np.ndarray, most: int) -> list[float]:
    """Share of random pairs that differ in at most 0, 1, ... ``most`` bits, given each bit's chance to differ."""
    chances = np.zeros(most + 1)
    chances[0] = 1.0
    for p in differ:
        chances[1:] = chances[1:] * (1 - p) + chances[:-1] * p
        chances[0] *= 1 - p
    return np.cumsum(chances).tolist()


def allocate(costs: list[list[float]], budget: int) -> tuple[float, list[int]]:
    """The cheapest thresholds from -1 up that add up to ``budget``; ``costs[i][t + 1]`` is that of t in partition i."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (spent, chosen) in best.items():
            for t, extra in enumerate(cost, start=-1):
                if total + t not in step or spent + extra < step[total + t][0]:
                    step[total + t] = (spent + extra, [*chosen, t])
        best = step
    return best[budget]


def plan_probes(n: int, together: np.ndarray, distance: int) -> list[int]:
    """Bit masks to probe: fingerprints within ``distance`` bits agree on all bits of at least one mask."""
    n = max(n, 1)
    share = np.diag(together) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(together / n - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(correlation, 0)
    plans = []
    for partitions in range(2, distance + 2) if distance else [1]:
        groups = group_bits(correlation, partitions)
        costs = []
        for group in groups:
            within = share_within(2 * share[group] * (1 - share[group]), distance)
            keys = [comb(len(group), t) for t in range(distance + 1)]
            costs.append([0.0, *(n * k + CANDIDATE_COST * n * n / 2 * w for k, w in zip(keys, within))])
        plans.append((*allocate(costs, distance - partitions + 1), groups))
    _, thresholds, groups = min(plans, key=lambda plan: plan[0])
    masks = []
    for group, threshold in zip(groups, thresholds):
        for free in combinations(group, threshold) if threshold >= 0 else ():
            masks.append(sum(1 << (BITS - 1 - bit) for bit in group if bit not in free))
    return masks


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of a signed number it would count the absolute value's bits


def _search(prints: np.ndarray, ids: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect what chains of small distances connect, found from neighbour to neighbour."""
    waiting = np.arange(len(prints))
    while len(waiting):
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            at = frontier.pop()
            near = _distance(prints[waiting], prints[at]) <= distance
            for other in waiting[near]:
                yield ids[at], ids[other]
                frontier.append(other)
            waiting = waiting[~near]


def _bucket_links(distance: int, most: int | None):
    """Task function over rows sorted by bucket: links, and the rows of buckets of more than ``most``."""

    def links(keys: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        same = keys[1:] == keys[:-1]
        near = same & (_distance(prints[1:], prints[:-1]) <= distance)
        found = [(ids[:-1][near], ids[1:][near])]
        starts = np.flatnonzero(np.r_[True, ~same])
        sizes = np.diff(np.r_[starts, len(keys)])
        broken = np.add.reduceat(np.r_[same & ~near, False].astype(np.int64), starts) > 0
        for start, size in zip(starts[broken & (sizes > 2)], sizes[broken & (sizes > 2)]):
            pairs = list(_search(prints[start : start + size], ids[start : start + size], distance))
            found.append((np.array([a for a, _ in pairs], ids.dtype), np.array([b for _, b in pairs], ids.dtype)))
        src, dst = (np.concatenate(side) for side in zip(*found))
        none = pa.nulls(len(src), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst), none, none], ["src", "dst", "key", "simhash"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        large = None  # the bucket whose rows go on to the search by pairs of blocks
        for batch in batches:
            rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            rows = [np.concatenate(pair) for pair in zip(held, rows)]
            last = rows[0][-1]
            cut = int(np.searchsorted(rows[0], last)) if len(rows[0]) else 0
            whole, held = [column[:cut] for column in rows], [column[cut:] for column in rows]
            if large is not None:
                past = int(np.searchsorted(whole[0], large, side="right"))
                yield _unsearched(*[column[:past] for column in whole])
                whole = [column[past:] for column in whole]
                large = large if last == large else None
            if len(whole[0]):
                yield from links(*whole)
            if most and (len(held[0]) > most or large is not None):
                yield _unsearched(*held)
                large, held = last, [column[:0] for column in held]
        if large is None and len(held[0]):
            yield from links(*held)

    return run


def _unsearched(keys: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    arrays = [pa.array(ids), pa.nulls(len(ids), pa.int64()), pa.array(keys), pa.array(prints)]
    return pa.RecordBatch.from_arrays(arrays, ["src", "dst", "key", "simhash"])


def links(prints: DataFrame, distance: int = 4, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``src``, ``dst``: links that connect all fingerprints that chains of small distances connect.

    ``prints`` has distinct ``simhash`` values, each with an ``id``.
    """
    schema = "src bigint, dst bigint, key bigint, simhash bigint"
    masks = plan_probes(*bit_statistics(prints), distance)
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("simhash").bitwiseAND(_signed(m))) for i, m in enumerate(masks)])
    keyed = prints.select(F.explode(keys).alias("key"), "simhash", "id")
    sorted_keys = keyed.repartition("key").sortWithinPartitions("key")
    first = stash(sorted_keys.mapInArrow(_bucket_links(distance, bucket_rows), schema).distinct(), "simhash-links")
    found = first.where(F.col("dst").isNotNull()).select("src", "dst")
    large = first.where(F.col("key").isNotNull()).select("key", "simhash", F.col("src").alias("id"))
    if large.isEmpty():
        return found
    # Blocks of a large bucket meet pair by pair: each task holds two blocks, and every two members meet somewhere.
    blocks = large.groupBy("key").agg(F.ceil(F.count("*") / bucket_rows).alias("blocks"))
    dealt = large.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("simhash"), "blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = dealt.select("key", "simhash", "id", "block", other).select(
        F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("key"), "simhash", "id"
    )
    rest = paired.repartition("key").sortWithinPartitions("key").mapInArrow(_bucket_links(distance, None), schema)
    return found.unionByName(rest.select("src", "dst")).distinct()


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, distance: int = 4
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id in reach, of every row."""
    prints = stash(fingerprints(docs, id_col, text_col, words).toDF("doc_id", "simhash"), "simhash")
    distinct = prints.where(F.col("doc_id").isNotNull()).groupBy("simhash").agg(F.min("doc_id").alias("id"))
    distinct = stash(distinct, "simhash-distinct")
    edges = stash(links(distinct, distance), "simhash-edges")
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    labels = connected_components(nodes, edges)
    named = distinct.join(labels, distinct["id"] == labels["node"], "left").select(
        "simhash", F.coalesce("label", "id").alias("component_id")
    )
    named = stash(named, "simhash-components")
    return prints.join(named, "simhash", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
