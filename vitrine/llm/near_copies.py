"""Groups of documents that are copies or near copies of each other.

A text is the set of its runs of neighbouring words, of a given length. Signatures come from circulant MinHash:
one permutation scatters the set, and a second one, shifted by one place for each coordinate,
gives all coordinates. Documents that agree in a band of coordinates are candidates, and the
full sets decide. Equal sets are merged before that, so copies cost nothing.

Within a band, every member is first compared with one leader, which another band chooses anew.
That settles most bands: all members but the leader are in one component. Texts that share the
other bands, directly or through others, form a family, in which members of different components
are compared with each other, block by block. So no link between candidates is missed, and only
the links found leave a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import text as t
from vitrine.llm.components import connected_components
from vitrine.session import checkpoint_root

#: Places that the permutations mix.
PLACES = 1 << 20
#: A pair of similarity 0.8 misses all bands with a probability of 3 in a million.
BANDS, ROWS = 42, 6
SIMILARITY = 80
SEED = 6
#: Shingles whose coordinates are held in memory at once.
CHUNK = 4096
#: Members of a family, and their shingles, that a block holds; two blocks meet in one task.
BLOCK, BLOCK_SHINGLES = 2000, 4_000_000


class Circulant:
    """Signatures from two permutations."""

    def __init__(self) -> None:
        random = np.random.default_rng(SEED)
        self.scatter = random.permutation(PLACES).astype(np.int32)
        order = random.permutation(PLACES).astype(np.int32)
        size = BANDS * ROWS
        self.shifted = np.lib.stride_tricks.sliding_window_view(
            np.concatenate([order, order[:size - 1]]), size)
        self.mix = random.integers(1, 1 << 62, ROWS, np.uint64) * np.uint64(2) + np.uint64(1)

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        """One key for each band."""
        places = self.scatter[(shingles & np.uint64(PLACES - 1)).astype(np.int64)]
        least = np.min([self.shifted[places[at:at + CHUNK]].min(axis=0)
                        for at in range(0, len(places), CHUNK)], axis=0)
        keys = (least.reshape(BANDS, ROWS).astype(np.uint64) * self.mix).sum(axis=1)
        return keys ^ (keys >> np.uint64(31))


def shingles(text: str, length: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``length`` neighbouring words, A to Z in lower case.
    A shorter text is one shingle; a text without words has none."""
    words = t.hash_words(t.lower_words(text))
    length = min(length, len(words))
    hashes = words[:len(words) - length + 1] if length else words
    for place in range(1, length):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[place:place + len(hashes)]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.unique(hashes)


def sign(docs: DataFrame, length: int) -> DataFrame:
    """``(doc_id, n_shingles, same, bands)``: ``same`` is equal for equal sets, and null, like
    ``bands``, for empty ones."""

    def run(batch: pa.RecordBatch) -> dict:
        circulant = t.kept_by_worker("circulant", Circulant)
        sets = [shingles(text, length) for text in t.texts_of(batch)]
        return {"doc_id": batch.column("doc_id"), "n_shingles": [len(s) for s in sets],
                "same": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bands": [circulant.bands(s).view(np.int64) if len(s) else None for s in sets]}

    return t.map_batches(t.empty_as_blank(docs, "doc_id"), run,
                         "doc_id long, n_shingles long, same binary, bands array<long>")


def shingle_sets(docs: DataFrame, ids: DataFrame, length: int) -> DataFrame:
    """``(id, s)``: the shingles of the documents in ``ids(doc_id)``."""

    def run(batch: pa.RecordBatch) -> dict:
        return {"id": batch.column("doc_id"),
                "s": [shingles(text, length).view(np.int64) for text in t.texts_of(batch)]}

    return t.map_batches(t.empty_as_blank(docs, "doc_id").join(ids, "doc_id", "left_semi"), run,
                         "id long, s array<long>")


def confirm(pairs: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose full sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = shingle_sets(docs, ids, length)
    shared = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("s").alias("sa")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("s").alias("sb")), "b")
            .where(100 * shared >= SIMILARITY * (F.size("sa") + F.size("sb") - shared))
            .select("a", "b"))


def links_across(members: pa.Table) -> pa.Table:
    """Links between the components of ``members(id, component, s)``: for each member outside
    the largest component, one to each other component that it is similar enough to."""
    ids, component = (members.column(c).to_numpy() for c in ("id", "component"))
    sets = members.column("s").combine_chunks()
    sizes = np.diff(sets.offsets.to_numpy())
    shingle, place = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    starts = sizes.cumsum() - sizes
    names, counts = np.unique(component, return_counts=True)
    a, b = [], []
    marked = np.zeros(len(shingle), bool)
    for i in np.flatnonzero(component != names[counts.argmax()]):
        own = place[starts[i]:starts[i] + sizes[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[place], starts, dtype=np.int64)
        marked[own] = False
        similar = 100 * shared >= SIMILARITY * (sizes + sizes[i] - shared)
        similar &= component != component[i]
        _, first = np.unique(component[similar], return_index=True)
        b += ids[similar][first].tolist()
        a += [int(ids[i])] * len(first)
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def remaining_links(grouped: DataFrame, groups: DataFrame, docs: DataFrame,
                    length: int) -> DataFrame:
    """Links between different components of ``groups`` inside a band that its leader didn't show.
    ``grouped(band, key, x, nx, y, ny)``: each text in a band, with the leader ``y``."""
    placed = (grouped.where("x != y").select("band", "key", "x", "nx")
              .join(groups.withColumnRenamed("node", "x"), "x", "left")
              .withColumn("component", F.coalesce("component", "x")))
    # The leader met everyone, so a band is settled if all others are in one component.
    unsettled = (placed.groupBy("band", "key")
                 .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                      F.min("x").alias("first")).where("low != high")
                 .select("band", "key", "first"))
    members = placed.join(unsettled, ["band", "key"]).checkpoint()
    families = connected_components(members.select(F.col("x").alias("a"), F.col("first").alias("b")))
    members = (members.select(F.col("x").alias("id"), "nx", "component").distinct()
               .join(families.toDF("id", "family"), "id"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("nx") / BLOCK_SHINGLES)).cast("int")
    members = members.join(members.groupBy("family").agg(blocks.alias("blocks")), "family").checkpoint()
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (members.join(shingle_sets(docs, members.select(F.col("id").alias("doc_id")), length), "id")
             .withColumn("own", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     "id", "component", "s"))
    return dealt.groupBy("family", "i", "j").applyInArrow(links_across, "a long, b long")


def pairs_of(rows: DataFrame) -> DataFrame:
    """Distinct ``(a, b)``, a < b, of rows ``(x, nx, y, ny)`` whose set sizes allow a link."""
    return (rows.where("x != y")
            .where(100 * F.least("nx", "ny") >= SIMILARITY * F.greatest("nx", "ny"))
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())


def near_copies(docs: DataFrame, length: int) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs(doc_id, text)``, by
    shingles of ``length`` words.

    A text without words, or null, is linked with nothing. Rows that repeat an id are copies of
    one document if their texts are equal. Other columns are ignored; an empty table gives an
    empty result."""
    checkpoint_root(docs.sparkSession)
    signed = sign(docs, length).checkpoint()
    texts = signed.where("same IS NOT NULL").groupBy("same").agg(
        F.min("doc_id").alias("x"), F.any_value("n_shingles").alias("nx"),
        F.any_value("bands").alias("bands"))
    members = texts.select("x", "nx", F.posexplode("bands").alias("band", "key"))
    leaders = (members.groupBy("band", "key")
               .agg(F.min_by(F.struct("x", "nx"), F.xxhash64("x", "band")).alias("l"),
                    F.count("*").alias("size")).where("size > 1")
               .select("band", "key", F.col("l.x").alias("y"), F.col("l.nx").alias("ny")))
    grouped = members.join(leaders, ["band", "key"]).checkpoint()
    links = confirm(pairs_of(grouped).checkpoint(), docs, length).checkpoint()
    groups = connected_components(links)

    more = remaining_links(grouped, groups, docs, length)
    groups = connected_components(links.union(more))

    named = texts.select("same", "x").join(groups.withColumnRenamed("node", "x"), "x", "left")
    return (signed.join(named, "same", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "x", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of every document by pairs of words, and whether it is the one that stays."""
    return near_copies(t.read_documents(spark, base_dir), 2)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns as they are. Runs of five words tell
    edited texts from copies.

    Texts without words are nobody's copies and stay. Ids are taken to be unique: rows that repeat
    an id stay or go together. An empty table stays empty."""
    dropped = near_copies(docs, 5).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
