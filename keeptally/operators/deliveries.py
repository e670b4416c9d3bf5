"""From delivery rows to records.

Landed rows are deliveries: a record (one ``record_id``) may be delivered again
later, usually in another file, and a file may be read twice. A record's first
delivery is its row with the earliest ``ingest_ts``, ties broken by the smallest
``source_file``; every field of the record is taken from that row.

One shuffle on ``record_id`` does the work. Record ids are near-unique, so no
key is hot, whatever the skew across applications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELIVERY_ORDER = ("ingest_ts", "source_file")


def first_deliveries(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``record_id``: its first delivery, restricted to ``columns``.

    ``columns`` defaults to every column of ``rows``. Only the named columns and
    the ordering columns travel through the shuffle.
    """
    keep = list(dict.fromkeys(["record_id"] + (columns or rows.columns)))
    needed = list(dict.fromkeys(keep + list(DELIVERY_ORDER)))
    w = Window.partitionBy("record_id").orderBy(
        F.col("ingest_ts").asc_nulls_last(), F.col("source_file").asc_nulls_last())
    return (rows.select(*needed)
            .withColumn("_delivery_rank", F.row_number().over(w))
            .where(F.col("_delivery_rank") == 1)
            .select(*keep))


def delivery_history(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per ``record_id``: the first delivery's ``columns`` and the delivery history.

    Adds ``first_ingest_ts``, ``last_ingest_ts``, ``deliveries`` (rows, exact
    copies included) and ``files`` (distinct ``source_file`` values). One
    aggregation, with map-side partial aggregation, on ``record_id``.
    """
    first = F.min(F.struct(*[F.col(c) for c in DELIVERY_ORDER],
                           *[F.col(c).alias(f"_v_{c}") for c in columns]))
    agg = rows.groupBy("record_id").agg(
        first.alias("_first"),
        F.max("ingest_ts").alias("last_ingest_ts"),
        F.count(F.lit(1)).alias("deliveries"),
        F.size(F.collect_set("source_file")).cast("bigint").alias("files"),
    )
    return agg.select(
        "record_id",
        *[F.col(f"_first._v_{c}").alias(c) for c in columns],
        F.col("_first.ingest_ts").alias("first_ingest_ts"),
        "last_ingest_ts", "deliveries", "files")
