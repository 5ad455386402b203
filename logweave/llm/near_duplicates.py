"""Near-duplicate documents by b-bit MinHash.

Each text becomes the set of its distinct five-word shingles. 128 minimum hashes
per set are cut into 32 bands of four; sets that agree on a band are candidates.
Of every minimum only the low four bits are kept, packed bit by bit, so the
similarity of a candidate pair is estimated by counting bits, corrected for
values that agree by chance. Pairs whose estimate is near or above the threshold
are confirmed on their full shingle sets, read from the texts.

No bucket is expanded into all its pairs. Equal sets count as one, the members of
a bucket are first compared with one hub, and confirmed links are joined into
components. Then every set meets the most similar of its buckets' hubs that lies in
another component, with new hubs in every turn, which joins chains of edited copies.
Members that are still in different components of one bucket are at last compared
wherever they share one of their rarest shingles, as all similar sets do, so no link
between components is lost.

At the threshold a pair misses all 32 bands with a probability of 5e-6; the
estimate is wrong by more than the margin allowed with one of about 1e-6.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logweave.llm.components import connected_components
from logweave.llm.words import mix, shingle_hashes, shingles_by_text, word_hashes
from logweave.sources.tables import load
from logweave.staging import staged

HASHES = 128
BANDS = 32
LOW_BITS = 4
SIMILAR_PERCENT = 75
ESTIMATE_MARGIN = 0.19
HUB_TURNS = 2

_SIGNED = "doc_id long, row_key long, n_shingles long, set_id long, bits array<long>, bands array<long>"
_rng = np.random.default_rng(20240503)
_FACTORS = _rng.integers(0, 1 << 32, (HASHES, 1), np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, (HASHES, 1), np.uint32)
_BAND_FACTORS = _rng.integers(0, 1 << 63, (1, HASHES // BANDS), np.uint64) | np.uint64(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest of every hash function over a non-empty set of shingles."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for a in range(0, len(values), 2048):
        np.minimum(low, (_FACTORS * values[a:a + 2048] + _SHIFTS).min(axis=1), out=low)
    return low


def packed_bits(low: np.ndarray) -> np.ndarray:
    """The low bits of the mixed minima: for every bit one run of HASHES bits, as 64-bit integers."""
    mixed = mix(low.astype(np.uint64))
    planes = [(mixed >> np.uint64(p)) & np.uint64(1) for p in range(LOW_BITS)]
    return np.packbits(np.concatenate(planes).astype(np.uint8)).view(np.int64)


def band_keys(low: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band, which also tells the bands apart."""
    rows = (low.astype(np.uint64).reshape(BANDS, -1) + np.uint64(1)) * _BAND_FACTORS
    return mix(rows.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, ids, bits, bands = [], [], [], []
        for shingles in shingles_by_text(batch.column("text")):
            distinct = np.unique(shingles)
            sizes.append(len(distinct))
            if not len(distinct):
                ids.append(None), bits.append(None), bands.append(None)
                continue
            low = minima(distinct)
            total = np.uint64(len(distinct)) + distinct.sum(dtype=np.uint64)
            ids.append(int(mix(np.array([total]))[0].view(np.int64)))
            bits.append(packed_bits(low))
            bands.append(band_keys(low))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row_key"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
             pa.array(bits, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "row_key", "n_shingles", "set_id", "bits", "bands"])


def estimated_similarity(x: Column, y: Column) -> Column:
    """Similarity of two packed signatures, corrected for low bits that agree by chance."""
    words = HASHES // 64
    differ = F.lit(0)
    for w in range(words):
        plane = None
        for p in range(LOW_BITS):
            d = x[p * words + w].bitwiseXOR(y[p * words + w])
            plane = d if plane is None else plane.bitwiseOR(d)
        differ = differ + F.bit_count(plane)
    chance = 1 / (1 << LOW_BITS)
    return (1 - differ / F.lit(HASHES) - chance) / (1 - chance)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two shingle sets reach the similarity threshold."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= SIMILAR_PERCENT * (len(a) + len(b) - shared)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = []
        for name in ("text_a", "text_b"):
            hashes, firsts = word_hashes(batch.column(name))
            sides.append([hashes[i:j] for i, j in zip(firsts[:-1], firsts[1:])])
        keep = [similar(np.unique(shingle_hashes(a)), np.unique(shingle_hashes(b))) for a, b in zip(*sides)]
        yield batch.select(["root_a", "root_b"]).filter(pa.array(keep, pa.bool_()))


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(shingles).view(np.int64) for shingles in shingles_by_text(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("set_id"), pa.array(found, pa.list_(pa.int64()))], ["set_id", "shingles"])


def _likely(x: Column, y: Column) -> Column:
    """Whether two signatures leave it open that the sets are similar."""
    return estimated_similarity(x, y) >= SIMILAR_PERCENT / 100 - ESTIMATE_MARGIN


def _sharing_rare_shingles(texts: DataFrame, roots: DataFrame, bits: DataFrame) -> DataFrame:
    """(a, b, root_a, root_b, estimate): every pair of ``texts`` (set_id, text) from two components that can reach the threshold.

    With all shingles in one order, rare ones first, two similar sets share a shingle
    among the first few of each; how many follows from their sizes, and so does how
    many may come before it. Edited copies that are too far apart differ in more rare
    shingles than that, so a large group of them gives few pairs, and of these the
    signatures rule out more before a pair is formed.
    """
    least = SIMILAR_PERCENT / 100
    listed = staged(texts.mapInArrow(_list_shingles, "set_id long, shingles array<long>").join(roots, "set_id"), "dedup-shingles")
    rows = listed.select("set_id", "root", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("held"))
    order = Window.partitionBy("set_id").orderBy("held", "shingle")
    ranked = rows.join(counts, "shingle").withColumn("at", F.row_number().over(order)).where("held > 1")
    first = ranked.where(F.col("at") <= F.col("n") - F.ceil(F.col("n") * least) + 1).drop("held")
    first = staged(first.join(bits, "set_id"), "dedup-rare")
    fields = ("set_id", "root", "n", "at", "bits")
    larger = first.select("shingle", *[F.col(c).alias(f"{c}_a") for c in fields])
    smaller = (first.where(F.col("at") <= F.col("n") - F.ceil(F.col("n") * (2 * least / (1 + least)) - 1e-9) + 1)
               .select(F.col("shingle").alias("same"), *[F.col(c).alias(f"{c}_b") for c in fields]))
    possible = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b")) + 1
    enough = ((F.col("root_a") != F.col("root_b")) & (F.col("n_b") <= F.col("n_a")) & (F.col("n_b") >= F.col("n_a") * least)
              & (possible >= (F.col("n_a") + F.col("n_b")) * (least / (1 + least)) - 1e-9) & _likely(F.col("bits_a"), F.col("bits_b")))
    return (larger.join(smaller, (F.col("shingle") == F.col("same")) & enough)
            .select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b"), "root_a", "root_b",
                    estimated_similarity(F.col("bits_a"), F.col("bits_b")).alias("estimate")).distinct())


def _texts_of(nodes: DataFrame, docs: DataFrame, signed: DataFrame) -> DataFrame:
    """(set_id, text): one text for every set id in ``nodes``."""
    holders = signed.join(nodes.distinct(), "set_id").groupBy("set_id").agg(F.min("row_key").alias("row_key"))
    return staged(docs.join(holders, "row_key").select("set_id", "text").dropDuplicates(["set_id"]), "dedup-texts")


def _confirmed(pairs: DataFrame, docs: DataFrame, signed: DataFrame) -> DataFrame:
    """The rows of ``pairs`` (a, b, root_a, root_b) whose full shingle sets are similar."""
    texts = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("set_id")), docs, signed)
    both = (pairs.join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return staged(both.mapInArrow(_confirm, "root_a long, root_b long"), "dedup-links")


def _merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` (set_id, root) after joining the components that ``links`` (root_a, root_b) connect."""
    joined = connected_components(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    return staged(roots.join(joined.select(F.col("node").alias("root"), F.col("root").alias("_new")), "root", "left")
                  .select("set_id", F.coalesce("_new", "root").alias("root")), "dedup-roots")


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose sets are in different components, with these."""
    both = (pairs.join(roots.select(F.col("set_id").alias("a"), F.col("root").alias("root_a")), "a")
            .join(roots.select(F.col("set_id").alias("b"), F.col("root").alias("root_b")), "b"))
    return both.where("root_a <> root_b").select("a", "b", "root_a", "root_b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (doc_id long, text string; other columns are ignored).

    Returns one row per input row: doc_id, n_shingles (size of its shingle set),
    component_id (smallest doc_id reachable over links), kept (whether that is its
    own doc_id), group_key (the same for all rows of a component, null for rows
    that cannot be linked) and row_key (a hash of doc_id and text). Null, empty
    and blank texts have no shingles and link with nothing. Rows with the same
    doc_id but other texts are told apart; repeated rows share a component. A
    null doc_id counts as larger than any other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.xxhash64("doc_id", "text").alias("row_key"))
    signed = staged(docs.select("doc_id", "row_key", "text").mapInArrow(_sign, _SIGNED), "dedup-signed")
    sets = signed.where("set_id is not null")
    members = sets.select("set_id", F.explode("bands").alias("band"))
    hubs = members.groupBy("band").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).where("hub < last")
    hubs = staged(hubs.select("band", "hub"), "dedup-hubs")

    shared = staged(members.join(hubs, "band").select("band", "hub", "set_id").distinct(), "dedup-shared")
    bits = staged(sets.join(shared.select("set_id").distinct(), "set_id").select("set_id", "bits")
                  .dropDuplicates(["set_id"]), "dedup-bits")
    # Signatures stay with the members of a bucket, so a pair is only formed once its estimate is high enough.
    shared = staged(shared.join(bits, "set_id"), "dedup-members")
    hub_bits = bits.select(F.col("set_id").alias("hub"), F.col("bits").alias("hub_bits"))
    compared = staged(shared.join(hub_bits, "hub").where((F.col("hub") != F.col("set_id")) & _likely(F.col("bits"), F.col("hub_bits")))
                      .select(F.col("hub").alias("a"), F.col("set_id").alias("b"), F.col("hub").alias("root_a"), F.col("set_id").alias("root_b"))
                      .distinct(), "dedup-pairs")
    alone = shared.select("set_id", F.col("set_id").alias("root")).distinct()
    roots = _merged(alone, _confirmed(compared, docs, signed))

    for turn in range(HUB_TURNS):
        placed = shared.select("band", "set_id", "bits").join(roots, "set_id")
        hub = F.min_by(F.struct("set_id", "root", "bits"), F.xxhash64("set_id", "band", F.lit(turn))).alias("hub")
        hubs = placed.groupBy("band").agg(hub, (F.min("root") < F.max("root")).alias("mixed")).where("mixed")
        near = (F.col("root") != F.col("hub.root")) & _likely(F.col("bits"), F.col("hub.bits"))
        closest = F.max_by(F.struct(F.col("hub.set_id").alias("b"), F.col("root").alias("root_a"), F.col("hub.root").alias("root_b")),
                           estimated_similarity(F.col("bits"), F.col("hub.bits"))).alias("pair")
        pairs = staged(placed.join(hubs.select("band", "hub"), "band").where(near).groupBy(F.col("set_id").alias("a")).agg(closest)
                       .select("a", "pair.*"), "dedup-pairs")
        if pairs.isEmpty():
            break
        roots = _merged(roots, _confirmed(pairs, docs, signed))

    placed = shared.select("band", "set_id").join(roots, "set_id")
    mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    apart = staged(placed.join(mixed, "band").select("set_id", "root").distinct(), "dedup-apart")
    if not apart.isEmpty():
        pairs = staged(_sharing_rare_shingles(_texts_of(apart.select("set_id"), docs, signed), apart, bits), "dedup-pairs")
        # One link joins two components, so the closest pair of each two is tried first. What is still apart then is compared in full.
        closest = pairs.groupBy("root_a", "root_b").agg(F.max_by(F.struct("a", "b"), "estimate").alias("pair"))
        roots = _merged(roots, _confirmed(closest.select("pair.a", "pair.b", "root_a", "root_b"), docs, signed))
        pairs = staged(_apart(pairs.select("a", "b"), roots), "dedup-pairs")
        roots = _merged(roots, _confirmed(pairs, docs, signed))

    placed = (signed.select("doc_id", "row_key", "n_shingles", "set_id")
              .join(roots, "set_id", "left")
              .withColumn("group_key", F.coalesce("root", "set_id")))
    lowest = placed.where("group_key is not null").groupBy("group_key").agg(F.min("doc_id").alias("lowest"))
    return (placed.join(lowest, "group_key", "left")
            .withColumn("component_id", F.coalesce("lowest", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
                    "group_key", "row_key"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    Rows that are equal in doc_id and text count as one. Columns stay as they are.
    """
    groups = near_duplicates(docs)
    own = F.coalesce("group_key", "row_key")
    kept = (groups.groupBy(own.alias("group")).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
                                                   .alias("first")).select(F.col("first.row_key").alias("_row_key")))
    keyed = docs.withColumn("_row_key", F.xxhash64(F.col("doc_id").cast("long"), "text"))
    return keyed.join(kept, "_row_key", "left_semi").dropDuplicates(["_row_key"]).drop("_row_key")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(load(spark, data_dir, "documents", ["doc_id", "text"]))
