"""Reading corpus tables, staging intermediate tables, and slicing Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.session import work_path
from aircast.sources.tables import read_table

# The ASCII white space that separates words: space, tab, line feed, vertical
# tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Bytes of text that a Python task works on at a time.
SLICE_BYTES = 1 << 20


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The documents table, or only the named columns of it."""
    table = read_table(spark, data_dir, "documents")
    return table.select(*columns) if columns else table


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Cuts the lineage at a table that every executor can read, so losing an
    executor never repeats the work before it.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized_ids(ids: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Ids, or short rows, to join many rows with: staged, and broadcast if there are at most ``most`` (8 MB of ids).

    Beyond that the join shuffles both sides, with the same result.
    """
    ids = stage(ids, "ids")
    return F.broadcast(ids) if ids.count() <= most else ids


# Holds the columns of documents that an operator doesn't need.
ASIDE = "_aside"


def set_aside(docs: DataFrame, *needed: str) -> DataFrame:
    """``docs`` with all but the ``needed`` columns in one struct, so that an operator's own names can't clash."""
    others = [c for c in docs.columns if c not in needed]
    return docs.select(*needed, *([F.struct(*[F.col(f"`{c}`") for c in others]).alias(ASIDE)] if others else []))


def put_back(packed: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that ``set_aside`` started from, in their order."""
    held = packed.schema[ASIDE].dataType.names if ASIDE in packed.columns else []
    return packed.select(*[F.col(ASIDE).getField(c).alias(c) if c in held else F.col(c) for c in columns])


def words(text: Column) -> Column:
    """Array of the words of a text (no words for a null or blank text)."""
    return F.array_remove(words_or_blank(text), "")


def words_or_blank(text: Column) -> Column:
    """The words of a text; one empty word for a null or blank text."""
    return F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE)), "[\\x20\\x09-\\x0D]+")


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", keep_null: bool = False) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``SLICE_BYTES`` of text (one row at least).

    A null text becomes the empty text unless ``keep_null``.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        place = batch.schema.get_field_index(column)
        if not keep_null:
            batch = batch.set_column(place, column, pc.fill_null(batch.column(place), ""))
        sizes = pc.fill_null(pc.binary_length(batch.column(place)), 0).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if held and held + size > SLICE_BYTES:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        yield batch.slice(start)
