"""Intermediate tables and checks that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import work_dir

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table under ``root``."""
    return spark.read.parquet(f"{root}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on the shared work storage and read it back.

    Later steps start from these files, so a lost executor costs no more than
    its own tasks.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def marked(df: DataFrame, value: Column, wanted: DataFrame, column: str, bits: int = 25) -> DataFrame:
    """Add a boolean ``column``: false where the 64-bit ``value`` is surely not in ``wanted``.

    ``wanted`` has one column of 64-bit hashes.  They become a bitmap of 2^bits
    places, 4 MB by default however many there are, which goes to every task;
    so rows can be told apart where they are read, without moving them.  A few
    other rows are marked as well, more of them the more hashes there are:
    callers confirm what is marked.
    """
    place = lambda hashed: F.shiftrightunsigned(hashed, 64 - bits) + 1
    hashes = place(F.col(wanted.columns[0]))
    maps = wanted.groupBy(F.bitmap_bucket_number(hashes).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(hashes)).alias("_bits")
    )
    at = F.bitmap_bit_position(F.col("_place"))
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    bit = F.pmod(F.expr("shiftright(_byte, cast(bitmap_bit_position(_place) % 8 as int))"), F.lit(2)) == 1
    return (
        df.withColumn("_place", place(value))
        .withColumn("_bucket", F.bitmap_bucket_number("_place"))
        .join(F.broadcast(maps), "_bucket", "left")
        .withColumn("_byte", byte)
        .withColumn(column, F.coalesce(bit, F.lit(False)))
        .drop("_place", "_bucket", "_bits", "_byte")
    )


def positions(df: DataFrame, order: list[str], column: str, name: str) -> DataFrame:
    """Add each row's 0-based place in the total order by ``order``.

    The rows are range-partitioned and sorted, each partition is counted, and
    the counts of the partitions before it are added: no step sees the whole
    order.  ``order`` must end in a unique column.  The table is written once,
    so that every reader sees the same places.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(
        df.repartitionByRange(tasks, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_row", 33))
        .withColumn("_row", F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))),
        name,
    )
    counts = placed.groupBy("_part").agg(F.count("*").alias("_n"))
    earlier = counts.select(F.col("_part").alias("_before"), "_n")
    starts = (
        counts.select("_part")
        .join(F.broadcast(earlier), F.col("_before") < F.col("_part"), "left")
        .groupBy("_part")
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_start"))
    )
    return placed.join(F.broadcast(starts), "_part").withColumn(column, F.col("_start") + F.col("_row")).drop(
        "_part", "_row", "_start"
    )
