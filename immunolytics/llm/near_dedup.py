"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification.

1. Every text becomes a signature of 256 values. Documents whose sets of
   five-word shingles are equal form one class, which continues as one row.
2. Signatures are cut into bands. Classes that agree on a band are
   candidates; the groups that candidates form, directly or through others,
   hold every pair that needs a look. Bands are as long as the similarity asked
   for allows: two sets that just reach it share no band with a probability of
   (1 - 0.85^8)^32 at 0.85, about 4 in 100,000, and (1 - 0.8^6)^42 at 0.8, about
   3 in a million.
3. Only texts in such groups are read again. Inside a group all pairs are
   compared on their full sets through the shingles they share. A large group
   is cut into blocks, and each pair of blocks is a task of its own, so no task
   grows with a group. Blocks return only links that join something new.
4. Union-find over the links, by Spark joins, gives each document its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunolytics.llm.components import connected_components
from immunolytics.llm.storage import saved
from immunolytics.llm.word_hashes import GOLDEN, mix, shingle_hashes, slices, word_hashes

SLOTS, MISSED = 257, 1e-4
UNSET = np.uint64(2**64 - 1)
BLOCK_SHINGLES = 400_000


def superminhash(shingles: np.ndarray, bounds: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """One signature row per text; a text without shingles keeps the unset value.

    Each shingle visits all slots in an order of its own, one slot per round,
    and a slot keeps the lowest value of the first round that reaches it. Once
    all slots of a text are reached, later rounds can't change them and the text
    drops out. Orders are affine maps modulo a prime number of slots: any two
    slots are visited as in a random order, which is what the variance depends on.
    """
    texts = len(bounds) - 1
    signature = np.full((texts, slots), UNSET)
    flat = signature.reshape(-1)
    text = np.repeat(np.arange(texts), np.diff(bounds))
    n = np.uint64(slots)
    step, start = np.uint64(1) + mix(shingles) % (n - np.uint64(1)), mix(shingles + GOLDEN) % n
    salts = np.arange(2, slots + 2, dtype=np.uint64) * GOLDEN
    waiting = np.flatnonzero(np.diff(bounds))
    for turn in range(slots):
        slot = text * slots + ((start + np.uint64(turn) * step) % n).astype(np.int64)
        free = flat[slot] == UNSET
        np.minimum.at(flat, slot[free], mix(shingles[free] + salts[turn]) >> np.uint64(1))
        waiting = waiting[(signature[waiting] == UNSET).any(axis=1)]
        if not len(waiting):
            break
        open_text = np.zeros(texts, bool)
        open_text[waiting] = True
        left = open_text[text]
        text, shingles, step, start = text[left], shingles[left], step[left], start[left]
    return signature


def band_length(percent: int) -> int:
    """The most values a band can have so that pairs of similarity ``percent`` / 100 are missed less often than ``MISSED``."""
    missed = lambda length: (1 - (percent / 100) ** length) ** (SLOTS // length)
    return max((n for n in range(1, 17) if missed(n) < MISSED), default=1)


def sign(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Per text: the size of its shingle set, a 128-bit digest of the set, and a hash per band of ``length`` values."""
    bands = SLOTS // length
    for batch in batches:
        for part, data, offsets in slices(batch, "text"):
            words, _, firsts = word_hashes(data, offsets)
            shingles, bounds = shingle_hashes(words, firsts)
            sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            sizes = np.array([len(s) for s in sets], np.int64)
            distinct, bounds = np.concatenate(sets), np.r_[0, np.cumsum(sizes)]
            sums = [np.r_[np.uint64(0), np.cumsum(mix(distinct + np.uint64(k)))] for k in (1, 2)]
            digest = np.stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums], axis=1)
            rows = superminhash(distinct, bounds)[:, : bands * length].reshape(-1, bands, length)
            band = np.broadcast_to(np.arange(bands, dtype=np.uint64) * GOLDEN, rows.shape[:2]).copy()
            for k in range(length):
                band = mix(band + rows[:, :, k])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(sizes),
                    pa.array([d.tobytes() for d in digest], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, band.size + 1, bands, dtype=np.int32), band.reshape(-1).view(np.int64)),
                ],
                ["doc_id", "n_shingles", "digest", "bands"],
            )


def shared_counts(a: np.ndarray, owner: np.ndarray, members: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each member in turn: how many shingles it shares with every member."""
    order = np.argsort(a, kind="stable")
    _, first, size = np.unique(a[order], return_index=True, return_counts=True)
    rank = np.empty(len(a), np.int64)
    rank[order] = np.repeat(np.arange(len(first)), size)
    holders = owner[order]
    bounds = np.searchsorted(owner, np.arange(members + 1))
    for i in range(members):
        own = rank[bounds[i] : bounds[i + 1]]
        n = size[own]
        at = np.repeat(first[own] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        yield i, np.bincount(holders[at], minlength=members)


def links_in_block(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """A spanning set of the pairs with a Jaccard similarity of ``percent`` or more among the texts of two blocks."""
    block = block.sort_values("node").reset_index(drop=True)
    texts = pa.array(block["text"], pa.large_string())
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    sets = []
    for _, data, offsets in slices(batch, "text"):
        shingles, bounds = shingle_hashes(*word_hashes(data, offsets)[::2])
        sets += [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    sizes = np.array([len(s) for s in sets])
    group = np.arange(len(sets))
    found = []
    for i, shared in shared_counts(np.concatenate(sets), np.repeat(group, sizes), len(sets)):
        alike = np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes - shared))
        for j in alike[(alike < i)]:
            if group[i] != group[j]:
                group[group == group[i]] = group[j]
                found.append((i, j))
    nodes = block["node"].to_numpy()
    return pd.DataFrame({"a": [nodes[i] for i, _ in found], "b": [nodes[j] for _, j in found]}, dtype="int64")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked if their shingle sets have a Jaccard similarity of at
    least ``percent`` / 100; a component is named after its smallest id, whose
    document is kept. NULL, empty and blank texts have no shingles and are never
    linked. Of rows that repeat a ``doc_id``, all are judged alike. Rows without an
    id can't name a group: they are kept unless a document with an id is linked.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    length = band_length(percent)
    signed = saved(texts.mapInArrow(lambda batches: sign(batches, length), "doc_id long, n_shingles long, digest binary, bands array<long>"))
    classes = saved(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n"))
    )
    banded = classes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = connected_components(banded.join(shared, "band").selectExpr("node a", "b"))
    members = saved(groups.join(classes.select("node", "n"), "node"))
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least("own", k).alias("i"), F.greatest("own", k).alias("j"))
    )
    together = (
        texts.join(placed, texts["doc_id"] == placed["node"])
        .dropDuplicates(["node"])
        .select("component", "node", "text", F.explode(pairs).alias("pair"))
    )
    links = together.groupBy("component", "pair").applyInPandas(
        lambda block: links_in_block(block, percent), "a long, b long"
    )
    linked = connected_components(links).withColumnRenamed("component", "component_id")
    named = classes.join(linked, "node", "left").select("digest", F.coalesce("component_id", "node").alias("component_id"))
    judged = signed.join(named.where("digest IS NOT NULL"), "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component = F.coalesce(component, F.col("doc_id"))
    return judged.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    )
