"""Dealing records to shards through a fixed set of virtual slots.

Each record hashes to one of a few thousand slots. Bytes are summed per slot,
and a small versioned map says which shard each slot lies in. Rebalancing, or
adding a shard, edits the map: slots stay where they are while their shard is
within its fair share, and only the surplus moves.

Defined results: a null text has no bytes and a record always counts one byte
more than its text; null ids are dealt by their text's checksum; repeated rows
get a place each; an empty table gives an empty result and an empty map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from reelhouse.llm.staging import staged
from reelhouse.session import scratch_path

SLOTS = 4096


def measure(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size, text_crc32 and virtual slot of each document."""
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
                        F.crc32(text).alias("text_crc32"))
    return sized.withColumn("vslot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)))


def slot_bytes(records: DataFrame) -> DataFrame:
    return records.groupBy("vslot").agg(F.sum("size").alias("bytes"))


def plan_slots(totals: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """The slot map (vslot, shard) that evens out the bytes in ``totals``.

    Slots of ``previous`` stay in their shard as long as it is within an even
    share; all others go, largest first, to the shard with the fewest bytes.
    Both tables have a row per slot at most, a few thousand however many
    records there are, so the plan is made in one row.
    """
    if previous is None:
        held = totals.select("vslot", "bytes", F.lit(None).cast("int").alias("shard"))
    else:
        in_shard = W.partitionBy("shard").orderBy(F.desc("bytes"), "vslot")
        share = F.sum("bytes").over(W.partitionBy()) / shards
        known = totals.join(previous.select("vslot", "shard"), "vslot", "left").select(
            "vslot", "bytes", "shard", share.alias("share"), F.sum("bytes").over(in_shard).alias("upto"))
        stays = (F.col("shard") < shards) & (F.col("upto") <= F.col("share"))
        held = known.select("vslot", "bytes", F.when(stays, F.col("shard")).cast("int").alias("shard"))
    one = held.agg(F.array_sort(F.collect_list(F.struct((-F.col("bytes")).alias("less"), "vslot", "shard"))).alias("all"))
    stay = F.filter("all", lambda s: s.shard.isNotNull())
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: F.aggregate(
        F.filter(stay, lambda s: s.shard == k), F.lit(0).cast("long"), lambda n, s: n - s.less))
    dealt = F.aggregate(
        F.filter("all", lambda s: s.shard.isNull()),
        F.struct(loads.alias("loads"), F.transform(stay, _placed).alias("placed")),
        _deal, lambda a: a.placed)
    return one.select(F.explode(dealt).alias("s")).select("s.vslot", "s.shard")


def _placed(slot: Column) -> Column:
    return F.struct(slot.vslot.alias("vslot"), slot.shard.alias("shard"))


def _deal(state: Column, slot: Column) -> Column:
    to = (F.array_position(state.loads, F.array_min(state.loads)) - 1).cast("int")
    return F.struct(
        F.transform(state.loads, lambda n, k: F.when(k == to, n - slot.less).otherwise(n)).alias("loads"),
        F.concat(state.placed, F.array(F.struct(slot.vslot.alias("vslot"), to.alias("shard")))).alias("placed"))


def store_map(slot_map: DataFrame, path: str, version: int) -> DataFrame:
    """Add ``slot_map`` to the maps under ``path`` as ``version``, and read it from there.

    A version is written once; writing it again is an error.
    """
    slot_map.write.parquet(f"{path}/version={version}")
    return read_map(slot_map.sparkSession, path, version)


def read_map(spark, path: str, version: int) -> DataFrame:
    return spark.read.schema("vslot long, shard int").parquet(f"{path}/version={version}")


def place(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """The shard of each record and its place there, counted from 0 without gaps.

    Records are numbered within their virtual slot, and the slots of a shard
    follow one another, so no task has to sort a whole shard.
    """
    counts = records.groupBy("vslot").agg(F.count("*").alias("n")).join(F.broadcast(slot_map), "vslot")
    before = W.partitionBy("shard").orderBy("vslot").rowsBetween(W.unboundedPreceding, -1)
    offsets = counts.select("vslot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(W.partitionBy("vslot").orderBy("doc_id", "text_crc32"))
    # At most one row per virtual slot, so the size of this side is fixed.
    return records.withColumn("within", within).join(F.broadcast(offsets), "vslot").withColumn(
        "slot", F.col("first") + F.col("within") - 1).drop("first", "within")


def shard_documents(docs: DataFrame, shards: int = 8, map_path: str | None = None) -> DataFrame:
    """Each document's shard and place, evened out by bytes; the map is stored as version 1."""
    records = staged(measure(docs), "shard-records")
    path = map_path or scratch_path(docs.sparkSession, "slot-maps")
    slot_map = store_map(plan_slots(slot_bytes(records), shards), path, 1)
    return place(records, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"), "vslot")
