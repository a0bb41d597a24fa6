"""Seeded per-station sample: exact size, distinct rows, values kept, independent of partitioning."""

import pytest
from pyspark.sql import functions as F

from aircast.operators import analysis as an
from aircast.sources import tables


def candidates(readings):
    v = an.with_display(readings).where(F.col("pm2_5").isNotNull() & F.col("aqi_display").isNotNull())
    return v.dropDuplicates(["ingest_seq"])


@pytest.mark.parametrize("size,slack", [(2500, None), (40, 0.0), (1, 0.0)])
def test_sample_is_exact_and_repeatable(spark, odd_dir, size, slack):
    r = tables.readings(spark, odd_dir)
    s = an.seeded_sample(r, size=size, slack=slack)
    cand = candidates(r)
    want = {x.station_id: min(size, x.c) for x in cand.groupBy("station_id").agg(F.count("*").alias("c")).collect()}
    got = {x.station_id: x.c for x in s.groupBy("station_id").agg(F.count("*").alias("c")).collect()}
    assert got == want
    assert s.count() == s.dropDuplicates(["ingest_seq"]).count()
    joined = s.join(cand.select("ingest_seq", F.col("pm2_5").alias("p"), F.col("aqi_display").alias("a")), "ingest_seq")
    assert joined.count() == s.count()
    assert joined.where("p <> pm2_5 OR a <> aqi_display").count() == 0
    again = an.seeded_sample(r.repartition(5), size=size, slack=slack)
    assert sorted(x.ingest_seq for x in s.select("ingest_seq").collect()) == \
        sorted(x.ingest_seq for x in again.select("ingest_seq").collect())


def test_sample_takes_the_smallest_hashes(spark, small_dir):
    r = tables.readings(spark, small_dir)
    s = {x.ingest_seq for x in an.seeded_sample(r, size=30, slack=0.0).collect()}
    u = (F.pmod(F.xxhash64(F.lit(42), F.col("ingest_seq")), F.lit(1 << 53)).cast("double") + 0.5) / float(1 << 53)
    cand = candidates(r).withColumn("_u", u).toPandas()
    want = set()
    for _, g in cand.groupby("station_id"):
        want |= set(g.sort_values(["_u", "ingest_seq"]).head(30)["ingest_seq"])
    assert s == want
