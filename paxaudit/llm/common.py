"""Helpers shared by the corpus operators: saved tables, record batches and joins on hot keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path

#: Bytes of text or binary values that one outgoing record batch gathers.
BATCH_BYTES = 4 << 20


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it again.

    The rows are then computed once, and a lost executor costs only a re-read.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def record_batches(
    rows: Iterable[tuple], schema: pa.Schema, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Pack row tuples into record batches of about ``limit`` bytes of variable-length values."""

    def batch() -> pa.RecordBatch:
        columns = [pa.array(c, f.type) for c, f in zip(zip(*held), schema)]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 32 + sum(len(v) for v in row if isinstance(v, (bytes, str)))
        if size >= limit:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def with_text_values(
    docs: DataFrame, make: Callable[[], Callable[[list], Iterable[tuple]]], fields: list[tuple[str, str, pa.DataType]], step: int = 256
) -> DataFrame:
    """Append columns computed from each row's whole ``text``; all other columns pass through.

    ``make`` runs once per task and returns a function from a list of texts to one tuple a text.
    ``fields`` gives each new column's name, Spark type and Arrow type; a column of the same name
    is replaced.
    """
    names = [name for name, _, _ in fields]
    docs = docs.drop(*names)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def run(batches):
        values = make()
        for batch in batches:
            for part in (batch.slice(k, step) for k in range(0, batch.num_rows, step)):
                new = zip(*values(part.column("text").to_pylist()))
                columns = [pa.array(v, kind) for v, (_, _, kind) in zip(new, fields)]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=[*part.schema.names, *names])

    return docs.mapInArrow(run, ", ".join([kept, *(f"{name} {kind}" for name, kind, _ in fields)]))


def spread_join(rows: DataFrame, lookup: DataFrame, keys: list[str], spread_by: str, parts: int = 64) -> DataFrame:
    """Left join of ``rows`` with a small-per-key ``lookup``, safe for keys that hold most rows.

    Rows of one key are spread over ``parts`` sub-keys by a hash of ``spread_by``; the lookup,
    which must hold one row per key, is repeated for each of them. NULL keys match each other.
    """
    part = F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int")
    left = rows.withColumn("_part", part)
    right = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col("_part").alias("_r_part"),
                         *[c for c in lookup.columns if c not in keys])
    match = F.col("_part") == F.col("_r_part")
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    return left.join(right, match, "left").drop("_part", "_r_part", *[f"_r_{k}" for k in keys])


def blocks(visits: DataFrame, key: str, limit: int) -> DataFrame:
    """Deal residents and visitors of each ``key`` into blocks of about ``limit`` rows a side.

    Every visitor meets every resident of its key in exactly one block ``(key, i, j)``. The sizes
    per key are broadcast: there is one row per anchor or cell, whose number the caller bounds.
    """
    sizes = visits.groupBy(key).agg(
        F.ceil(F.greatest(F.count_if("home"), F.lit(1)) / limit).cast("int").alias("_is"),
        F.ceil(F.count("*") / limit).cast("int").alias("_js"),
    )
    dealt = visits.join(F.broadcast(sizes), key)
    turn = F.xxhash64("node", F.lit("block"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    residents = dealt.where("home").withColumn("i", F.pmod(turn, F.col("_is")).cast("int")).withColumn("j", F.explode(every("_js")))
    visitors = dealt.withColumn("home", F.lit(False)).withColumn("j", F.pmod(turn, F.col("_js")).cast("int"))
    visitors = visitors.withColumn("i", F.explode(every("_is")))
    return residents.unionByName(visitors).drop("_is", "_js")


def numbered(rows: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 in ``order`` as column ``name``.

    The table is sorted over all tasks and written; only row counts per task and group are added up
    afterwards, so no task holds a whole group. ``group`` holds no NULL.
    """
    placed = saved(rows.orderBy(group, *order).withColumn("_row", F.monotonically_increasing_id()), "sorted-rows")
    placed = placed.withColumn("_task", F.shiftright("_row", 33))
    counts = placed.groupBy(group, "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_count"))
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "_task", (F.coalesce(F.sum("_count").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return placed.join(starts, [group, "_task"]).withColumn(name, F.col("_row") + F.col("_shift")).drop("_row", "_task", "_shift")
