"""Document fingerprints by SimHash, and the search for fingerprints within a Hamming radius.

Every pair of neighbouring words votes on each of 128 bits by the bits of its
hash, with its length as its weight; the majority decides. A single word votes alone. Texts that
share most of their wording so differ in few bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immunolytics.llm.word_hashes import GOLDEN, SLICE_BYTES, mix, slices, word_hashes

BITS = 128
MAX_WEIGHT = 64
#: The eight votes, 1 or -1, of each value of a byte.
SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32) * 2 - 1


def simhash(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The fingerprint of each text as 16 bytes; a text without words has only zeros."""
    words, lengths, firsts = word_hashes(data, offsets)
    pairs = mix(words[:-1] + words[1:] * GOLDEN)
    weights = np.minimum(lengths[:-1] + lengths[1:], MAX_WEIGHT).astype(np.float32)
    halves = np.stack([pairs, mix(pairs + GOLDEN)], axis=1).view(np.uint8).reshape(-1, BITS // 8)
    votes = np.zeros((len(offsets) - 1, BITS), np.float32)
    for i, (a, b) in enumerate(zip(firsts[:-1], firsts[1:], strict=True)):
        if b - a > 1:
            votes[i] = weights[a : b - 1] @ SIGNS[halves[a : b - 1]].reshape(-1, BITS)
        elif b > a:
            votes[i] = SIGNS[mix(words[a] + np.arange(2, dtype=np.uint64)).view(np.uint8)].reshape(-1)
    return np.packbits(votes > 0, axis=1)


def fingerprints_of(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text as 32 hexadecimal digits; NULL counts as empty."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    parts = slices(batch, "text", SLICE_BYTES // 8)
    return pa.array([x.tobytes().hex() for _, data, at in parts for x in simhash(data, at)], pa.string())


def fingerprint(text: str) -> Column:
    """The fingerprint of a text column."""
    return F.arrow_udf(fingerprints_of, "string")(text)


def distance(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    halves = [F.conv(F.substring(x, at, 16), 16, -10).cast("long") for at in (1, 17) for x in (a, b)]
    return F.bit_count(halves[0].bitwiseXOR(halves[1])) + F.bit_count(halves[2].bitwiseXOR(halves[3]))


def likeness(a: Column, b: Column) -> Column:
    """The cosine that the differing bits stand for, from 0 (nothing in common) to 1 (equal fingerprints)."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * (np.pi / BITS)))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3, equal_blocks: int = 2) -> DataFrame:
    """All pairs of a ``query`` and a ``match`` fingerprint that differ in at most ``radius`` bits.

    Both inputs have a column ``fingerprint``; repeats and NULLs are left out first.
    The 32 digits are cut into ``radius + equal_blocks`` blocks, of which at least
    ``equal_blocks`` agree in any such pair. One table per choice of that many
    blocks, with these blocks in front as the key, therefore finds every pair.
    """
    edges = np.linspace(0, BITS // 4, radius + equal_blocks + 1).astype(int)

    def tables(prints: DataFrame, name: str) -> DataFrame:
        fp = F.col("fingerprint")
        block = [F.substring(fp, int(a) + 1, int(b - a)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        keys = [F.concat(F.lit(f"{k}:"), *x) for k, x in enumerate(combinations(block, equal_blocks))]
        distinct = prints.select("fingerprint").dropna().distinct()
        return distinct.select(fp.alias(name), F.explode(F.array(*keys)).alias("key"))

    candidates = tables(queries, "query").join(tables(prints, "match"), "key")
    return candidates.where(distance(F.col("query"), F.col("match")) <= radius).select("query", "match").distinct()


def with_next_document(docs: DataFrame, blocks: int) -> DataFrame:
    """Add ``next_text`` and ``next_fingerprint``: those of the document with the next lower id, after the last the first.

    Ids are cut into ranges of about equal size. The first document of each range
    is also sent to the range before it, so every range is complete in itself and
    texts move once. Only one id per range reaches the driver. Rows that repeat
    an id follow each other in the order of their texts; a NULL id comes last.
    """
    key = F.coalesce("doc_id", F.lit(-(2**63)))
    keyed = docs.withColumn("_key", key)
    bounds = np.array(sorted(set(keyed.approxQuantile("_key", [i / blocks for i in range(1, blocks)], 0.1 / blocks))), np.float64)

    def block_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int32))

    block = F.arrow_udf(block_of, "int")
    heads = sorted(map(tuple, keyed.groupBy(block("_key").alias("b")).agg(F.max("_key")).collect()))
    before = {head: heads[(i + 1) % len(heads)][0] for i, (_, head) in enumerate(heads)}

    @F.arrow_udf("array<int>")
    def places(ids: pa.Array) -> pa.Array:
        own = block_of(ids).to_pylist()
        return pa.array([[b, before[i]] if i in before else [b] for b, i in zip(own, ids.to_pylist(), strict=True)], pa.list_(pa.int32()))

    placed = keyed.select("*", F.posexplode(places("_key")).alias("_copy", "_block"))
    order = Window.partitionBy("_block").orderBy("_copy", F.desc("_key"), "text")
    led = placed.withColumns({f"next_{c}": F.lead(c).over(order) for c in ("text", "fingerprint")})
    return led.where("_copy = 0").drop("_key", "_copy", "_block")


def compare_with_edits(docs: DataFrame, blocks: int = 64) -> DataFrame:
    """Fingerprint every text and an edited form of it, whose last third is the start of the next document.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``; a NULL text counts as empty.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    pairs = with_next_document(texts.withColumn("fingerprint", fingerprint("text")), blocks)
    sized = pairs.withColumn("n_chars", F.length("text").cast("long"))
    edited = F.expr("concat(left(text, int(n_chars - n_chars div 3)), left(next_text, int(n_chars div 3)))")
    made = sized.select("doc_id", "n_chars", "fingerprint", "next_fingerprint", edited.alias("edited"))
    prints = made.withColumns({"edited_sha256": F.sha2("edited", 256), "edited_fingerprint": fingerprint("edited")})
    near = {"near_edited": "edited_fingerprint", "near_next": "next_fingerprint"}
    likes = [likeness(F.col("fingerprint"), F.col(c)).alias(k) for k, c in near.items()]
    return prints.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", *likes)
