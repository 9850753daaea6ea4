"""Streams equal the batch backtest on closed ticks, across a stop and restart."""

import os

from pyspark.sql import functions as F

from pulseboard.operators import anomaly, buckets
from pulseboard.sources.tables import FEED_SPEC, POINT_SPEC, conform
from pulseboard.operators import points
from pulseboard.streaming import continuous as stream
from tests.helpers import close


def _split_by_time(spark, src, dst, column, cut):
    """Two files: rows before ``cut`` and the rest, so the second arrives later."""
    df = spark.read.parquet(src)
    os.makedirs(dst)
    df.where(F.col(column) < F.lit(cut)).coalesce(1).write.parquet(os.path.join(dst, "part1"))
    return df.where(F.col(column) >= F.lit(cut)).coalesce(1)


def _same(a, b):
    ra = sorted(tuple(r) for r in a.collect())
    rb = sorted(tuple(r) for r in b.collect())
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert all(close(u, v) for u, v in zip(x, y)), (x, y)


def test_feed_sigma_stream_restart_matches_backtest(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001", "feed_actions.parquet")
    inbox = os.path.join(scratch, "in")
    rest = _split_by_time(spark, src, inbox, "time", "2026-10-01 00:00:00")
    data, checkpoint = stream.stream_folders(scratch, "feed")
    schema = spark.read.parquet(src).schema

    def run():
        s = conform(spark.readStream.schema(schema).parquet(inbox + "/*"), FEED_SPEC)
        stream.run_to_parquet(stream.sigma_check_stream(s, "feed"), data, checkpoint)

    run()
    first = spark.read.parquet(data).count()
    rest.write.parquet(os.path.join(inbox, "part2"))
    run()
    run()
    out = spark.read.parquet(data)
    assert out.count() > first
    assert out.groupBy("tick", "source", "metric").count().where("count > 1").count() == 0

    feed = conform(spark.read.parquet(src), FEED_SPEC)
    w = feed.agg(F.max("time")).first()[0]
    series = buckets.to_series(buckets.feed_buckets(feed), "feed", buckets.FEED_METRICS)
    batch = anomaly.sigma_backtest(series).where(
        F.col("tick") <= F.lit(w) - F.expr("INTERVAL 30 MINUTES")
    )
    _same(out.select(*batch.columns), batch)


def test_points_stream_drops_repeats(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    src = os.path.join(folder, "metric_points.parquet")
    pts = stream.read_stream(spark, src, POINT_SPEC)
    data, checkpoint = stream.stream_folders(scratch, "points")
    stream.run_to_parquet(stream.points_sigma_check_stream(pts), data, checkpoint)
    out = spark.read.parquet(data)
    batch_pts = conform(spark.read.parquet(src), POINT_SPEC)
    w = batch_pts.agg(F.max("bucket")).first()[0]
    batch = points.points_backtest(batch_pts).where(
        F.col("tick") <= F.lit(w) - F.expr("INTERVAL 30 MINUTES")
    )
    _same(out.select(*batch.columns), batch)


def test_late_rows_inside_and_behind_the_watermark(spark, scratch):
    """One file per micro-batch; a restart between the second and third file.

    A late row still inside the 30-minute delay joins its bucket; one behind
    the watermark arrives after its bucket was emitted and is dropped.
    """
    from tests.helpers import feed_rows

    inbox = os.path.join(scratch, "inbox")
    batches = [
        [(1, "view", "2024-01-09 12:00:00"), (2, "view", "2024-01-09 12:01:00")],
        [(3, "view", "2024-01-09 13:00:00"), (4, "view", "2024-01-09 12:05:00")],  # late, inside
        [(5, "view", "2024-01-09 12:10:00"), (6, "view", "2024-01-09 14:00:00")],  # late, behind
        [(7, "view", "2024-01-10 00:00:00")],  # far ahead: closes the earlier buckets
    ]
    data, checkpoint = stream.stream_folders(scratch, "feed")

    def write(i):
        feed_rows(spark, batches[i]).coalesce(1).write.parquet(os.path.join(inbox, f"b{i}"))

    def run():
        s = spark.readStream.schema(feed_rows(spark, batches[0]).schema).option(
            "maxFilesPerTrigger", "1"
        ).parquet(inbox + "/*")
        out = stream.feed_bucket_stream(conform(s, FEED_SPEC)).select("bucket", "active_users", "views")
        stream.run_to_parquet(out, data, checkpoint)

    write(0)
    write(1)
    run()
    write(2)
    write(3)
    run()
    got = {r.bucket.strftime("%H:%M"): (r.active_users, r.views) for r in spark.read.parquet(data).collect()}
    assert got["12:00"] == (3, 3)
    assert got["13:00"] == (1, 1)
    assert got["14:00"] == (1, 1)
    assert len(got) == 3


def test_state_is_evicted_behind_the_watermark(spark, data_root, scratch):
    """After a drain only the open tail stays in state, not the history."""
    src = os.path.join(data_root, "sf0.01", "feed_actions.parquet")
    feed = stream.read_stream(spark, src, FEED_SPEC)
    data, checkpoint = stream.stream_folders(scratch, "feed")
    query = stream.run_to_parquet(stream.sigma_check_stream(feed, "feed"), data, checkpoint)
    rows_in = spark.read.parquet(src).count()
    held = [op["numRowsTotal"] for op in query.lastProgress["stateOperators"]]
    # Per-user state of the last buckets, one bucket row per open bucket, and
    # at most a day of sliding windows for the four metrics.
    assert sum(held) < 0.05 * rows_in
    assert max(held) <= 4 * 97 + 1000


def test_state_of_a_replay_lies_on_disk_in_enough_partitions(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001", "feed_actions.parquet")
    rows, cores = spark.read.parquet(src).count(), spark.sparkContext.defaultParallelism
    assert stream.partitions_for(spark, src) == cores
    assert stream.partitions_for(spark, src, rows=rows // (3 * cores)) >= 3 * cores
    data, checkpoint = stream.stream_folders(scratch, "state")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    feed = stream.read_stream(spark, src, FEED_SPEC)
    query = stream.run_to_parquet(stream.feed_daily_stream(feed), data, checkpoint, state_partitions=3)
    stores = [s for p in query.recentProgress for s in p.stateOperators]
    assert stores and all(s.numShufflePartitions == 3 and any(m.startswith("rocksdb") for m in s.customMetrics) for s in stores)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_one_file_in_another_store_is_read_as_a_stream(spark, scratch):
    from tests.helpers import feed_rows

    rows = [(1, "view", "2024-01-09 12:00:00"), (2, "like", "2024-01-09 12:01:00")]
    feed_rows(spark, rows).coalesce(1).write.parquet(f"{scratch}/table")
    src = spark.read.parquet(f"{scratch}/table").inputFiles()[0].removeprefix("file://")
    for i, path in enumerate([f"file://{src}", f"file:{src}", os.path.relpath(src)]):
        data, checkpoint = stream.stream_folders(scratch, f"feed{i}")
        stream.run_to_parquet(stream.read_stream(spark, path, FEED_SPEC), data, checkpoint)
        assert spark.read.parquet(data).count() == 2


def test_state_of_a_bucket_holds_sets_of_users(spark, scratch):
    src = os.path.join(scratch, "feed")
    users = spark.range(5000).select(
        F.when(F.col("id") > 0, F.col("id")).alias("user_id"), F.lit("view").alias("action"), F.lit("2026-09-01 00:01:00").alias("time")
    )
    late = spark.createDataFrame([(1, "view", "2026-09-01 03:00:00")], users.schema)
    rows = users.union(users).union(late).withColumn("time", F.to_timestamp("time"))
    rows.write.parquet(src)
    events = spark.readStream.schema(rows.schema).parquet(src)
    data, checkpoint = stream.stream_folders(scratch, "out")
    query = stream.run_to_parquet(stream.feed_bucket_stream(events), data, checkpoint)
    assert [(r.active_users, r.views, r.likes) for r in spark.read.parquet(data).collect()] == [(4999, 9998, 0)]
    written = [op["numRowsUpdated"] for p in query.recentProgress for op in p.stateOperators]
    assert 0 < max(written) <= stream.USER_SHARES + 1
