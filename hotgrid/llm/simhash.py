"""SimHash near-duplicates: fingerprints within a few bits of each other, grouped.

A fingerprint's segments are mapped to their numbers of set bits. Two
fingerprints differ in at least as many bits as these vectors differ in sum,
so a grid join of the vectors finds every link: each vector is entered in its
own cell and in the cells one step away, and two vectors at most two steps
apart always meet in one. The fingerprints that meet in a cell are then
compared bit by bit. In a crowded cell, where the pairs would be too many, the
same rule is applied to single bits instead: two fingerprints at most two bits
apart are both within one bit of some third number, and a number has only 64
others within one bit. So no list of all pairs is made, however many copies a
text has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.jobs import run_dir
from hotgrid.llm.texts import per_text, read_documents
from hotgrid.plans.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
_SEED = 42
_BITS = 64
_FEW = 32  # fingerprints of a cell that are compared pair by pair
_AT_ONCE = 1 << 16  # shingles of a text whose bits are held at once
# The fingerprint has 32 segments of two bits; _LOWEST has the lower bit of each.
# With longer segments, chance meetings would grow with the square of the corpus.
_LOWEST = 0x5555555555555555


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer; zero for a text without words.

    A-Z are lower-cased, words are separated by ASCII white space, and a text
    shorter than a shingle is one shingle. Each XXH64 of a shingle has a vote
    per bit, repeated shingles included; a bit is set by more than half of them.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    starts, ends = starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    digest, votes = xxhash.xxh64_digest, np.zeros(_BITS, dtype=np.int64)
    for at in range(0, len(starts), _AT_ONCE):
        hashes = b"".join([digest(joined[a:b], _SEED) for a, b in zip(starts[at:at + _AT_ONCE], ends[at:at + _AT_ONCE])])
        votes += np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, _BITS // 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big", signed=True)


def _bit_counts(value: Column) -> Column:
    """The number of set bits in each segment of two, written into its two bits."""
    other, lowest = F.shiftrightunsigned(value, 1), F.lit(_LOWEST)
    both, one = value.bitwiseAND(other).bitwiseAND(lowest), value.bitwiseXOR(other).bitwiseAND(lowest)
    return F.shiftleft(both, 1).bitwiseOR(one)


def _one_step(cell: Column) -> Column:
    """A cell of the grid of bit counts and all cells one step away from it."""
    steps = []
    for segment in range(0, _BITS, 2):
        count = F.shiftrightunsigned(cell, segment).bitwiseAND(F.lit(3))
        # Between 0 and 1 the lower bit changes, between 1 and 2 both do.
        low, high = (cell.bitwiseXOR(F.shiftleft(F.lit(change).cast("bigint"), segment)) for change in (1, 3))
        steps += [F.when(count < 2, low), F.when(count > 0, high)]
    return F.array_compact(F.array(cell, *steps))


def _one_bit(value: Column) -> Column:
    """A fingerprint and all numbers one bit away from it."""
    return F.array(value, *[value.bitwiseXOR(F.shiftleft(F.lit(1).cast("bigint"), bit)) for bit in range(_BITS)])


def _linked(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b)) <= MAX_BITS


def link_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """``(a, b)``: enough links between the distinct ``fingerprint`` values to connect all within two bits.

    Every link joins two values that differ in at most two bits, and any two
    such values are connected through links.
    """
    spread = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = (fingerprints.repartition(spread, F.xxhash64("fingerprint"))  # each becomes up to 65 rows
             .select("fingerprint", F.explode(_one_step(_bit_counts(F.col("fingerprint")))).alias("cell")))
    met = cells.withColumn("n", F.count("*").over(Window.partitionBy("cell"))).where(F.col("n") > 1).checkpoint()
    few = met.where(F.col("n") <= _FEW).groupBy("cell").agg(F.collect_list("fingerprint").alias("others"))
    pairs = few.select(F.explode("others").alias("a"), "others").select(
        "a", F.explode(F.filter("others", lambda b: (F.col("a") < b) & _linked(F.col("a"), b))).alias("b"))
    crowded = met.where(F.col("n") > _FEW).select("fingerprint").distinct()
    around = crowded.select("fingerprint", F.explode(_one_bit(F.col("fingerprint"))).alias("middle"))
    least = F.min("fingerprint").over(Window.partitionBy("middle"))  # 65 values at most
    through = around.select(least.alias("a"), F.col("fingerprint").alias("b"))
    return pairs.union(through.where((F.col("a") != F.col("b")) & _linked(F.col("a"), F.col("b")))).distinct()


def near_duplicates(docs: DataFrame, folder: str, shingle: int = SHINGLE_WORDS, key: str = "doc_id") -> DataFrame:
    """``(key, fingerprint, component_id)``: documents linked by fingerprints at most two bits apart.

    ``component_id`` is the least key that can be reached over links, the row's
    own included. Fingerprints are written to ``folder`` once. Null and empty
    texts have fingerprint zero, which links like any other. Every row is
    returned, repeated ones too; a null key takes part but names no component
    unless nothing else does. Other columns of ``docs`` are dropped.
    """

    def compute(texts: list[str | None]) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in texts], pa.int64())

    docs.select(key, per_text(compute, "bigint")(F.col("text")).alias("fingerprint")).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    distinct = rows.groupBy("fingerprint").agg(F.min(key).alias("first"))
    linked = connected_components(link_fingerprints(distinct.select("fingerprint")), "a", "b").withColumnRenamed("node", "fingerprint")
    # A component can hold very many fingerprints: its least key is combined before the shuffle.
    named = distinct.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    components = named.select("fingerprint", "component").join(least, "component").select("fingerprint", "component_id")
    return rows.join(components, "fingerprint").select(key, "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints and near-duplicate groups of all documents."""
    found = near_duplicates(read_documents(spark, tables_dir), run_dir(spark, "simhash"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
