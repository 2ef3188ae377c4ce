"""Sharding over fixed virtual slots.

Every record hashes into one of a fixed number of slots, and a small versioned
table maps slots to shards.  Balancing or adding a shard edits that table:
only the records of the slots that change owner move.  The table has one row
per slot whatever the corpus size, so it can be sorted, folded and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huescope.llm.corpus import documents, stored
from huescope.session import path_exists

SLOTS = 8192
SHARDS = 8
KEPT_SHARE = 0.97  # of a shard's fair share that stays put when the map is edited


def with_slots(docs: DataFrame, slots: int = SLOTS, carried: tuple[str, ...] = (),
               copy: str | None = None) -> DataFrame:
    """Key, size, checksum and virtual slot of every document, and the ``carried`` columns.

    The slot depends on ``doc_id``, or on the text where that is null, and on the
    number of the ``copy`` if a column holds one.
    """
    text = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    key = F.xxhash64(F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text")),
                     *([copy] if copy else []))
    return docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(key, F.lit(slots)).cast("int").alias("virtual_slot"), *carried)


def slot_loads(rows: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``virtual_slot, bytes, n_rows`` for every slot, empty ones included."""
    loads = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"),
                                             F.count("*").alias("n_rows"))
    every = rows.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(loads, "virtual_slot", "left").fillna(0, ["bytes", "n_rows"])


def first_map(loads: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Version 0 of the slot map: slots dealt to shards in turn."""
    return loads.select("virtual_slot", F.pmod("virtual_slot", F.lit(shards)).alias("shard"),
                        F.lit(0).alias("version"))


def rebalance(slot_map: DataFrame, loads: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The next version of the slot map, with nearly equal bytes in every shard.

    Each shard keeps its largest slots up to slightly under the fair share and
    gives up the rest; those go, largest first, to the shard that is emptiest
    at the time.  ``shards`` may exceed the number in use: the new ones start
    empty and only receive.
    """
    total = loads.agg(F.sum("bytes").alias("total"))
    order = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    placed = (slot_map.join(loads, "virtual_slot").crossJoin(F.broadcast(total))
              .withColumn("filled", F.sum("bytes").over(order))
              .withColumn("stays", F.col("filled") <= F.col("total") * KEPT_SHARE / shards))
    folded = placed.agg(
        F.max("version").alias("version"),
        F.collect_list(F.when(F.col("stays"), F.struct("shard", "bytes"))).alias("kept"),
        F.sort_array(F.collect_list(F.when(~F.col("stays"), F.struct(
            "bytes", F.col("virtual_slot")))), asc=False).alias("freed"))
    start = folded.select("version", "freed", F.expr(
        f"transform(sequence(0, {shards - 1}), s -> aggregate(filter(kept, k -> k.shard = s), "
        "0L, (total, k) -> total + k.bytes))").alias("load"))
    dealt = start.select("version", "freed", F.expr("""
        aggregate(freed, struct(load, cast(array() as array<int>) as owner),
            (state, slot) -> named_struct(
                'load', transform(state.load, (bytes, i) -> bytes + if(
                    i + 1 = array_position(state.load, array_min(state.load)), slot.bytes, 0L)),
                'owner', concat(state.owner, array(cast(
                    array_position(state.load, array_min(state.load)) - 1 as int)))),
            state -> state.owner)""").alias("owner"))
    moves = dealt.select(F.explode(F.arrays_zip("freed", "owner")).alias("m")).select(
        F.col("m.freed.virtual_slot").alias("virtual_slot"), F.col("m.owner").alias("owner"))
    return (slot_map.join(moves, "virtual_slot", "left")
            .select("virtual_slot", F.coalesce("owner", "shard").alias("shard"),
                    (F.col("version") + 1).alias("version")))


def place(rows: DataFrame, slot_map: DataFrame, loads: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Shard of every row and its gapless position there.

    A slot's first position follows from the row counts of the slots before it
    in the shard, so rows are only numbered within their slot.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot")
    starts = (slot_map.join(loads, "virtual_slot")
              .withColumn("start", F.sum("n_rows").over(before) - F.col("n_rows"))
              .select("virtual_slot", "shard", "start", "version"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    # The map has exactly ``slots`` rows of four numbers.
    return (rows.withColumn("nth", F.row_number().over(within))
            .join(F.broadcast(starts), "virtual_slot")
            .withColumn("slot", F.col("start") + F.col("nth") - 1))


def shard_documents(docs: DataFrame, shards: int = SHARDS, carried: tuple[str, ...] = (),
                    copy: str | None = None, maps: str | None = None) -> DataFrame:
    """Put all documents into ``shards`` shards of nearly equal bytes.

    Returns one row per input row: ``doc_id, size, text_crc32, law, shard,
    slot, grown_shard, virtual_slot, map_version`` and the ``carried`` columns
    of ``docs``, such as the text.  A null text counts as
    empty, repeated rows are placed one by one, and an empty table gives an
    empty result.  A ``carried`` column must not have the name of another result
    column.

    ``copy`` names a column that numbers the copies of a document, which then go to
    slots of their own.  ``maps`` is a folder that keeps all versions of the
    slot map: a run starts from the newest, so that few documents move, and
    adds its own.
    """
    rows = with_slots(docs, carried=carried, copy=copy)
    loads = stored(slot_loads(rows), "slot-loads")
    spark = docs.sparkSession
    if maps and path_exists(spark, f"{maps}/_SUCCESS"):
        known = spark.read.parquet(maps)
        current = known.filter(F.col("version") == known.agg(F.max("version")).first()[0])
    else:
        current = first_map(loads, shards)
    current = stored(rebalance(current, loads, shards), "slot-map")
    if maps:
        current.write.mode("append").parquet(maps)
    return place(rows, current, loads).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
        F.col("version").alias("map_version"), *carried)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of the ``documents`` table."""
    return shard_documents(documents(spark, folder))
