"""Sharding by fixed virtual slots.

A record's id hashes to one of a fixed number of slots, for good.  A small,
versioned map says which shard holds each slot.  Rebalancing edits the map, so
only the records of the slots that move are copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.text import whole_text
from meterwise.session import materialize

SLOTS = 4096
SHARDS = 16


def virtual_slot(record_id: Column, slots: int = SLOTS) -> Column:
    """The slot of a record; it depends on the id and the number of slots alone."""
    return F.pmod(F.xxhash64(record_id), F.lit(slots)).cast("int")


def _deal(slots: DataFrame, loads: DataFrame) -> DataFrame:
    """Give each slot (vslot, bytes), largest first, to the shard with the least bytes so far.

    The slot table has a fixed number of rows, so one array holds it.
    """
    both = slots.select("vslot", "bytes", F.lit(None).cast("int").alias("shard")).unionByName(
        loads.select(F.lit(None).cast("int").alias("vslot"), "bytes", "shard"))
    arrays = both.agg(
        F.expr("sort_array(collect_list(struct(-bytes AS neg_bytes, vslot)) FILTER (WHERE shard IS NULL))")
        .alias("todo"),
        F.expr("transform(sort_array(collect_list(struct(shard, bytes)) FILTER (WHERE shard IS NOT NULL)),"
               " x -> x.bytes)").alias("loads"))
    dealt = F.expr("""
        aggregate(
          todo,
          named_struct('loads', loads, 'placed', cast(array() AS array<int>)),
          (state, slot) -> named_struct(
            'loads', transform(state.loads, (bytes, i) ->
                if(i + 1 = array_position(state.loads, array_min(state.loads)), bytes - slot.neg_bytes, bytes)),
            'placed', array_append(state.placed,
                cast(array_position(state.loads, array_min(state.loads)) - 1 AS int)))
        ).placed""")
    return (
        arrays.select("todo", dealt.alias("placed"))
        .select(F.explode(F.arrays_zip("todo", "placed")).alias("x"))
        .select(F.col("x.todo.vslot").alias("vslot"), F.col("x.placed").alias("shard"))
    )


def _shards(slots: DataFrame, shards: int) -> DataFrame:
    return slots.sparkSession.range(shards, numPartitions=1).select(F.col("id").cast("int").alias("shard"))


def complete_slot_map(slot_map: DataFrame, shards: int, n_slots: int = SLOTS) -> DataFrame:
    """The map with the slots that it lacks, each dealt to the shard with the fewest slots.

    This depends on the map alone, so a slot has the same shard whatever data
    is placed by it.
    """
    held = slot_map.select("version", "vslot", "shard")
    every = slot_map.sparkSession.range(n_slots, numPartitions=1).select(F.col("id").cast("int").alias("vslot"))
    lacking = every.join(held, "vslot", "left_anti").withColumn("bytes", F.lit(1).cast("long"))
    loads = (_shards(slot_map, shards).join(held.groupBy("shard").agg(F.count("*").alias("bytes")), "shard", "left")
             .select("shard", F.coalesce("bytes", F.lit(0)).alias("bytes")))
    version = held.agg(F.coalesce(F.max("version"), F.lit(1)).alias("version"))
    return held.unionByName(_deal(lacking, loads).crossJoin(version))


def assign_slots(slots: DataFrame, shards: int = SHARDS, n_slots: int = SLOTS) -> DataFrame:
    """The first version of a map: (version, vslot, shard) from the bytes of each slot.

    It lists all slots, so that it also places records that come later.
    """
    loads = _shards(slots, shards).withColumn("bytes", F.lit(0).cast("long"))
    filled = materialize(_deal(slots.select("vslot", "bytes").where("bytes > 0"), loads), "slot-map")
    return complete_slot_map(filled.select(F.lit(1).alias("version"), "vslot", "shard"), shards, n_slots)


def rebalance_slots(slot_map: DataFrame, slots: DataFrame, shards: int, n_slots: int = SLOTS) -> DataFrame:
    """The next version of a map, for new slot sizes or another number of shards.

    Every shard keeps its slots, smallest first, up to an equal share of all
    bytes.  Only the slots beyond it, new slots and those of removed shards are
    dealt out again.  Slots without a size are empty.
    """
    whole = Window.partitionBy()
    held = (
        slots.select("vslot", "bytes").join(slot_map.select("vslot", "shard", "version"), "vslot", "full")
        .withColumn("bytes", F.coalesce("bytes", F.lit(0)))
        .withColumn("version", F.max("version").over(whole) + 1)
        .withColumn("share", F.sum("bytes").over(whole) / shards)
        .withColumn("shard", F.when(F.col("shard") < shards, F.col("shard")))
    )
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy("bytes", "vslot"))
    held = materialize(
        held.withColumn("stays", F.col("shard").isNotNull() & (filled <= F.col("share"))), "slot-map")
    stays = held.where("stays")
    loads = (_shards(slots, shards).join(stays.groupBy("shard").agg(F.sum("bytes").alias("bytes")), "shard", "left")
             .select("shard", F.coalesce("bytes", F.lit(0)).alias("bytes")))
    moved = _deal(held.where("NOT stays AND bytes > 0"), loads)
    placed = materialize(
        stays.select("vslot", "shard").unionByName(moved)
        .join(held.select("vslot", "version"), "vslot")
        .select("version", "vslot", "shard"), "slot-map")
    return complete_slot_map(placed, shards, n_slots)


def shard_records(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS,
                  slots: int = SLOTS, slot_map: DataFrame | None = None) -> DataFrame:
    """Place every document in a shard, with near-equal bytes per shard.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes of the text
    plus one), ``text_crc32``, ``vslot``, ``shard`` and ``position`` (gapless
    from 0 within the shard).  With a ``slot_map`` of earlier data, its shards
    hold, and slots that it lacks are dealt to them; otherwise a first map for
    ``shards`` shards is made.

    NULL texts have one byte of size.  Rows without an id share one slot, and
    repeated rows get positions of their own.  Other columns are ignored.
    """
    rows = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(whole_text(F.col(text_col))) + F.lit(1)).cast("long").alias("size"),
            F.crc32(whole_text(F.col(text_col))).alias("text_crc32"),
            virtual_slot(F.col(id_col), slots).alias("vslot"),
        ),
        "shard-sizes",
    )
    per_slot = rows.groupBy("vslot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    if slot_map is None:
        slot_map = assign_slots(per_slot, shards, slots)
    else:
        last = slot_map.agg(F.max("shard")).first()[0]
        slot_map = complete_slot_map(slot_map, shards if last is None else last + 1, slots)
    slot_map = materialize(slot_map, "slot-map")
    earlier = Window.partitionBy("shard").orderBy("vslot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (per_slot.join(slot_map.select("vslot", "shard"), "vslot")
              .select("vslot", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")))
    place = F.row_number().over(Window.partitionBy("vslot").orderBy("doc_id", "text_crc32", "size")) - 1
    return (
        rows.withColumn("place", place).join(starts, "vslot")
        .select(F.col("doc_id").alias(id_col), "size", "text_crc32", "vslot", "shard",
                (F.col("first") + F.col("place")).alias("position"))
    )
