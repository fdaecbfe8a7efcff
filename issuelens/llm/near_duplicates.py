"""Near-duplicate documents: SuperMinHash signatures, banding, verification, grouping.

SuperMinHash gives every shingle one value for each signature position, in the
order of a random permutation of its own, and each round of values lies above
the last. So the signature is final, and the work stops, as soon as every
position has a value of an earlier round.

Texts with equal shingle sets form a class, compared through one member.
Classes sharing a band of their signatures are candidates. A band's classes
are first compared with one leader, which joins the bulk of a large group
through few links. Those still outside the band's main group are then compared
with everything not yet in theirs. Two sets that differ in a number of shingles
also differ in the parity of at most as many hash buckets, so a few stored bits
rule out most pairs for certain; full shingle sets decide the others. The
number and width of the bands follow from the wanted similarity, so that a pair
just at the limit shares no band less than once in a million.

Texts without words, null ones included, are linked with nothing. A row without
a doc_id joins the documents with its own shingle set, and no others. Rows that
share a doc_id but differ in text are placed by their own shingle sets; where
other sets are compared with them, one stands for all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil, log, log1p

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.llm.components import connected_components
from issuelens.llm.shingles import WordHashes, scramble, shingle_set
from issuelens.sources.tables import read_table
from issuelens.workspace import stored

POSITIONS = 256
PARITY_BITS = 512
SIGNED_TOGETHER = 20_000
MISSED_PAIRS = 1e-6

_FRACTION = np.uint64((1 << 48) - 1)


def super_minhash(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures (one row of ``POSITIONS`` integers) of non-empty hash sets.

    A value holds the round in its upper 16 bits and a uniform fraction below.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    seed = np.concatenate(sets)
    order = np.tile(np.arange(POSITIONS, dtype=np.uint8), (len(seed), 1))
    signature = np.full(len(sets) * POSITIONS, np.iinfo(np.uint64).max, np.uint64)
    for step in range(POSITIONS):
        draw = scramble(seed + np.uint64((step + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        pick = step + (draw >> np.uint64(48)).astype(np.int64) % (POSITIONS - step)
        element = np.arange(len(seed))
        place = order[element, pick]
        order[element, pick] = order[:, step]
        value = (draw * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(16)) & _FRACTION | np.uint64(step << 48)
        np.minimum.at(signature, owner * POSITIONS + place, value)
        open_sets = (signature.reshape(-1, POSITIONS).max(1) == np.iinfo(np.uint64).max)[owner]
        if not open_sets.any():
            break
        if open_sets.sum() < len(seed):
            seed, owner, order = seed[open_sets], owner[open_sets], order[open_sets]
    return signature.reshape(-1, POSITIONS)


def band_shape(percent: int) -> tuple[int, int]:
    """Number of bands and values per band, the widest that still miss under ``MISSED_PAIRS`` at the limit."""
    for rows in range(5, 0, -1):
        bands = ceil(log(MISSED_PAIRS) / log1p(-min(0.999, percent / 100) ** rows))
        if bands * rows <= POSITIONS:
            return bands, rows
    raise ValueError(f"{POSITIONS} positions cannot find pairs at {percent} %")


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band and signature."""
    parts = signatures[:, : bands * rows].reshape(len(signatures), bands, rows)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for k in range(rows):
        keys = scramble(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether each of ``PARITY_BITS`` hash buckets holds an odd number of shingles, packed into longs."""
    counts = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


SKETCH = "n_shingles long, shingle_key binary, bands array<long>, bits array<long>"


def sketch(width: int, percent: int) -> Callable[[str], Column]:
    """A column function from text (bytes) to the size, digest, band keys and parities of its shingle set."""

    shape = band_shape(percent)

    @F.pandas_udf(SKETCH)
    def sketches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for texts in batches:
            sets = [shingle_set(t, width, hashes) for t in texts]
            bands = [[]] * len(sets)
            for members, signatures in _signatures(sets):
                for k, keys in zip(members, band_keys(signatures, *shape)):
                    bands[k] = keys
            keys = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            yield pd.DataFrame(
                {
                    "n_shingles": [len(s) for s in sets],
                    "shingle_key": keys,
                    "bands": bands,
                    "bits": [parities(s) for s in sets],
                }
            )

    return sketches


def _signatures(sets: list[np.ndarray]) -> Iterator[tuple[list[int], np.ndarray]]:
    """Signatures of all non-empty sets, a few at a time: their places in ``sets`` and one row each.

    At most about ``SIGNED_TOGETHER`` shingles are worked on at once. A larger
    set is taken in parts, as the least values of the parts are those of the whole.
    """
    members, held = [], 0
    for k, shingles in enumerate(sets):
        if len(shingles) > SIGNED_TOGETHER:
            parts = np.array_split(shingles, len(shingles) // SIGNED_TOGETHER + 1)
            yield [k], reduce(np.minimum, (super_minhash([part]) for part in parts))
        elif len(shingles):
            members.append(k)
            held += len(shingles)
        if held > SIGNED_TOGETHER:
            yield members, super_minhash([sets[m] for m in members])
            members, held = [], 0
    if members:
        yield members, super_minhash([sets[m] for m in members])


def _similar(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those pairs (``a``, ``b``) whose full shingle sets share at least ``percent`` % of their union."""

    @F.pandas_udf("boolean")
    def linked(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for left, right in batches:
            found, last, known = [], None, None
            for a, b in zip(left, right):
                if a != last:
                    last, known = a, shingle_set(a, width, hashes)
                other = shingle_set(b, width, hashes)
                both = len(np.intersect1d(known, other, assume_unique=True))
                found.append(100 * both >= percent * (len(known) + len(other) - both))
            yield pd.Series(found, dtype=bool)

    first, second = (texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    both = pairs.join(second, "b").join(first, "a")
    return both.filter(linked("text_a", "text_b")).select("a", "b")


def _plausible(percent: int) -> Column:
    """Sizes and parities of ``a`` and ``b`` leave the similarity possible."""
    small, large = F.least("a.s.n", "b.s.n"), F.greatest("a.s.n", "b.s.n")
    differing = sum(F.bit_count(F.col("a.s.bits")[k].bitwiseXOR(F.col("b.s.bits")[k])) for k in range(PARITY_BITS // 64))
    return (100 * small >= percent * large) & ((100 + percent) * differing <= (100 - percent) * (small + large))


def _grouped(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Band members with their group so far, at first each its own."""
    if groups is None:
        return members.withColumn("group", F.col("id"))
    return members.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")


def _pairs(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Distinct plausible pairs that share a band and are in different groups."""
    joined = left.alias("a").join(
        right.alias("b"), (F.col("a.band") == F.col("b.band")) & (F.col("a.group") != F.col("b.group")) & _plausible(percent)
    )
    return joined.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def _link_classes(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame | None:
    """Component of every linked class, or None where there are no links.

    ``members`` holds band, id and sketch ``s``; ``texts`` the text of each id.
    """
    groups = None
    for leader_order in (F.col("id"), F.xxhash64("id"), None):
        grouped = _grouped(members, groups)
        main = (
            grouped.groupBy("band", "group")
            .agg(F.count("*").alias("n"))
            .groupBy("band")
            .agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.count("*").alias("groups"))
            .filter("groups > 1")
        )
        grouped = stored(grouped.join(main, "band").drop("groups"))
        if grouped.isEmpty():
            break
        if leader_order is None:
            pairs = _pairs(grouped.filter("group != main"), grouped, percent)
        else:
            leader = grouped.groupBy("band").agg(F.min_by(F.struct("id", "s", "group"), leader_order).alias("l"))
            pairs = _pairs(grouped, leader.select("band", "l.*"), percent)
        found = _similar(pairs, texts, width, percent)
        groups = connected_components(stored(found if groups is None else found.unionAll(groups.toDF("a", "b"))))
        members = grouped.select("band", "id", "s")
    return groups


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicates among ``documents`` (columns ``doc_id`` and ``text``).

    Two documents are linked when their sets of ``width``-word shingles share
    at least ``percent`` % of their union. Returns one row per row of the
    input: doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links) and shingle_key (equal for equal shingle sets).
    """
    documents = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    sketched = stored(documents.select("doc_id", sketch(width, percent)("text").alias("s")).select("doc_id", "s.*"))
    worded = sketched.filter("n_shingles > 0")
    classes = worded.groupBy("shingle_key").agg(
        F.min("doc_id").alias("id"),
        F.first("bands").alias("bands"),
        F.first(F.struct(F.col("n_shingles").alias("n"), "bits")).alias("s"),
    )
    classes = stored(classes)
    banded = classes.filter("id is not null").select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1").select("band")
    members = stored(banded.join(shared, "band").join(classes.select("id", "s"), "id"))
    # Stored first, the ids have a known size: the texts are shuffled only if there are too many ids to broadcast.
    ids = stored(members.select("id").distinct().sortWithinPartitions("id"))
    texts = stored(documents.withColumnRenamed("doc_id", "id").join(ids, "id").dropDuplicates(["id"]))
    groups = _link_classes(members, texts, width, percent)
    named = classes.select("shingle_key", "id")
    if groups is not None:
        named = named.join(groups, "id", "left").select("shingle_key", F.coalesce("component", "id").alias("id"))
    component = F.when(F.col("n_shingles") > 0, F.col("id")).otherwise(F.col("doc_id"))
    rows = sketched.select("doc_id", "n_shingles", "shingle_key").join(named, "shingle_key", "left")
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), "shingle_key")


def deduplicate(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document over 3-word shingles at 85 % overlap, and whether it is kept."""
    groups = near_duplicate_groups(read_table(spark, tables, "documents"), width=3, percent=85)
    return groups.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def drop_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one document, the one with the smallest doc_id, of each near-duplicate group.

    Repeated rows of a kept document stay once. Of rows that share a doc_id but
    differ in text, all stay if one does. Rows without a doc_id cannot be named
    as copies: those with equal texts stay once.
    """
    groups = stored(near_duplicate_groups(documents, width, percent))
    is_copy = F.bool_and(F.col("doc_id") != F.col("component_id"))
    copies = groups.groupBy("doc_id").agg(is_copy.alias("copy")).filter("copy").select("doc_id")
    copies = stored(copies.sortWithinPartitions("doc_id"))
    kept = documents.join(copies, "doc_id", "left_anti").select(documents.columns)
    repeated = groups.filter("n_shingles > 0").groupBy("doc_id").agg(F.count("*").alias("rows")).filter("rows > 1")
    if repeated.isEmpty():
        return kept
    ids = repeated.select(F.col("doc_id").alias("again"))
    same = kept["doc_id"].eqNullSafe(ids["again"])
    return kept.join(ids, same, "left_anti").unionByName(
        kept.join(ids, same, "left_semi").dropDuplicates(["doc_id", "text"])
    )
