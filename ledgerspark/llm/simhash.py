"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints are linked when they differ in at most ``max_bits`` bits.
Links are found with a generalised pigeonhole index: correlated bits are put
into the same partition, every partition gets its own threshold, and if the
thresholds plus one add up to ``max_bits`` plus one, any linked pair stays
within the threshold of at least one partition. Partition borders and
thresholds come from a dynamic program over estimated candidate counts.
"""

from __future__ import annotations

from itertools import accumulate, combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.components import connected_components
from ledgerspark.llm.storage import materialise

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2
# Buckets up to this size are compared pair by pair. In denser ones the
# linked fingerprints are found through the points they have in common.
PAIRWISE_BUCKET = 48
# Cost of moving one index key, in compared pairs.
KEY_COST = 4
_HASH_SEED = 42
_HASHES_PER_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased (A-Z) word shingles of ``text``, as a
    signed 64-bit number; zero when there is no word."""
    # On bytes, lower() and split() know ASCII letters and white space only.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    spans = list(zip(starts, ends[shingle - 1:])) or [(0, len(joined) + 1)]
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(spans), _HASHES_PER_BLOCK):
        block = np.array([digest(joined[a:b - 1], _HASH_SEED) for a, b in spans[i:i + _HASHES_PER_BLOCK]],
                         dtype="<u8")
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(2 * ones > len(spans), bitorder="little")
    return int(packed.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): the fingerprint of every row of ``docs``."""
    @F.pandas_udf("long")
    def simhash(text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in text], dtype="int64")

    return docs.select("doc_id", simhash("text").alias("bits"))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for every two bits how many have both set."""
    def together(batches):
        total = np.zeros((BITS, BITS))
        rows = 0
        for batch in batches:
            raw = batch["bits"].to_numpy(dtype="<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float64)
            total += bits.T @ bits
            rows += len(bits)
        if rows:
            yield pd.DataFrame({"cell": range(BITS * BITS + 1), "n": [*total.ravel().astype("int64"), rows]})

    cells = (prints.select("bits").mapInPandas(together, "cell int, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(BITS * BITS + 1, dtype=np.int64)
    for r in cells:
        counts[r["cell"]] = r["n"]
    return int(counts[-1]), counts[:-1].reshape(BITS, BITS)


def correlated_order(n: int, both: np.ndarray) -> list[int]:
    """The bits in a chain in which each is followed by the one most
    correlated with it among those left."""
    share = both / max(n, 1)
    p = share.diagonal()
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    corr = np.abs(share - np.outer(p, p)) / np.outer(spread, spread)
    chain = [0]
    while len(chain) < BITS:
        left = [b for b in range(BITS) if b not in chain]
        chain.append(max(left, key=lambda b: (corr[chain[-1], b], -b)))
    return chain


def partition_plan(n: int, both: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[list[int], int]]:
    """Partitions of the bits with their thresholds, cheapest by estimate.

    The chance that two random fingerprints differ in at most t bits of a
    stretch of the chain follows from the joint counts of neighbouring bits.
    """
    chain = correlated_order(n, both)
    share = both / max(n, 1)

    def step(i: int, j: int) -> tuple[np.ndarray, float]:
        """Chances of (bit i differs, bit j differs), and of i differing."""
        p11, p1x, px1 = share[i, j], share[i, i], share[j, j]
        p10, p01 = p1x - p11, px1 - p11
        p00 = 1 - p11 - p10 - p01
        same_i = [p00 ** 2 + p01 ** 2 + p10 ** 2 + p11 ** 2, 2 * (p00 * p01 + p10 * p11)]
        diff_i = [2 * (p00 * p10 + p01 * p11), 2 * (p00 * p11 + p01 * p10)]
        return np.array([same_i, diff_i]), 2 * p1x * (1 - p1x)

    cost = {}
    for a in range(BITS):
        differs = step(chain[a], chain[a])[1]
        # state[d, k]: chance that the last bit differs (d) with k differing so far
        state = np.zeros((2, max_bits + 1))
        state[0, 0] = 1 - differs
        if max_bits:
            state[1, 1] = differs
        for b in range(a + 1, BITS + 1):
            within = np.cumsum(state.sum(axis=0))
            for t in range(max_bits + 1):
                cost[a, b, t] = n * n / 2 * within[t] + KEY_COST * n * comb(b - a, t)
            if b < BITS:
                joint, differs = step(chain[b - 1], chain[b])
                onward = joint / np.maximum(joint.sum(axis=1, keepdims=True), 1e-12)
                new = np.zeros_like(state)
                new[0] = state[0] * onward[0, 0] + state[1] * onward[1, 0]
                new[1, 1:] = (state[0] * onward[0, 1] + state[1] * onward[1, 1])[:-1]
                state = new
    # best[b, used]: cheapest cover of the first b bits whose thresholds plus one add up to used
    best = {(0, 0): (0.0, [])}
    for b in range(1, BITS + 1):
        for used in range(1, max_bits + 2):
            options = [(best[a, used - t - 1][0] + cost[a, b, t], a, t)
                       for a in range(b) for t in range(used) if (a, used - t - 1) in best]
            if options:
                c, a, t = min(options)
                best[b, used] = (c, [*best[a, used - t - 1][1], (a, b, t)])
    return [(chain[a:b], t) for a, b, t in best[BITS, max_bits + 1][1]]


def index_masks(plan: list[tuple[list[int], int]]) -> list[int]:
    """Bit masks such that fingerprints within a partition's threshold agree
    under at least one of its masks."""
    masks = []
    for bits, threshold in plan:
        for left_out in combinations(bits, threshold):
            mask = sum(1 << b for b in bits if b not in left_out)
            masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): pairs of distinct fingerprints that connect everything within
    ``max_bits`` bits. ``prints`` holds each fingerprint once as ``bits``.

    In dense buckets not every close pair is listed, but chains of listed
    pairs, each within the limit, join the same fingerprints.
    """
    masks = index_masks(partition_plan(*bit_statistics(prints), max_bits))
    keys = prints.select("bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in masks]))
                         .alias("mask", "key"))
    shared = keys.groupBy("mask", "key").agg(F.count("*").alias("members")).where("members > 1")
    members = materialise(keys.join(shared, ["mask", "key"]), "simhash-buckets")

    small = members.where(F.col("members") <= PAIRWISE_BUCKET)
    pairs = (small.select("mask", "key", F.col("bits").alias("a"))
             .join(small.select("mask", "key", F.col("bits").alias("b")), ["mask", "key"])
             .where("a < b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
             .select("a", "b"))

    # Two fingerprints are within max_bits of each other exactly if some point
    # lies within half of that (rounded down) of one and half (rounded up) of
    # the other; only few fingerprints surround any one point.
    near, far = max_bits // 2, (max_bits + 1) // 2
    flips = [(sum(1 << b for b in c), r) for r in range(far + 1) for c in combinations(range(BITS), r)]
    flip_table = F.array(*[F.struct(F.lit(m - (1 << BITS) if m >> (BITS - 1) else m).alias("flip"),
                                    F.lit(r).alias("distance")) for m, r in flips])
    dense = members.where(F.col("members") > PAIRWISE_BUCKET).select("bits").distinct()
    around = (dense.select("bits", F.explode(flip_table).alias("f"))
              .select("bits", F.col("bits").bitwiseXOR(F.col("f.flip")).alias("point"),
                      (F.col("f.distance") <= near).alias("is_near")))
    stars = (around.groupBy("point")
             .agg(F.min(F.when(F.col("is_near"), F.col("bits"))).alias("b"), F.collect_set("bits").alias("all"))
             .where(F.col("b").isNotNull() & (F.size("all") > 1))
             .select(F.explode("all").alias("a"), "b").where("a <> b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of near duplicates of every document.

    Returns one row (doc_id, fingerprint, component_id) per row of ``docs``
    (doc_id, text; other columns are ignored). ``component_id`` is the
    smallest doc_id that a chain of linked documents reaches. A null or blank
    text has fingerprint zero and links like any other; a null doc_id is
    never the smallest, and a group without any doc_id gets null.
    """
    marked = materialise(fingerprints(docs, shingle), "simhash-fingerprints")
    prints = materialise(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    labels = connected_components(links(prints.select("bits"), max_bits))
    rooted = (prints.join(labels, prints["bits"] == labels["node"], "left")
              .select("bits", "first_id", F.coalesce("root", "bits").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = rooted.join(groups, "root").select("bits", "component_id")
    return (marked.join(by_print, "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_per_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the
    smallest doc_id stays, once, also if that doc_id is repeated. Rows
    without a doc_id cannot be named as members of a group and all stay."""
    groups = near_duplicates(docs.where("doc_id IS NOT NULL"), shingle, max_bits)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .union(docs.where("doc_id IS NULL")).select(docs.columns))
