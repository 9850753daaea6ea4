"""Every Parquet file of an ingest needs the required columns, whatever its place in the set."""

import os

import pytest

from pulseboard.sources.ingest import ingest_feed_actions, ingest_message_actions
from pulseboard.sources.tables import SchemaError
from tests.helpers import feed_rows, message_rows


@pytest.mark.parametrize("bad", ["a", "z"])
def test_one_file_without_a_required_column_stops_the_job(spark, scratch, bad):
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    rows = feed_rows(spark, [(1, "view", "2026-01-05 10:00:00"), (2, "like", "2026-01-06 10:00:00")]).coalesce(1)
    rows.write.parquet(f"{source}/m")
    rows.drop("action").write.parquet(f"{source}/{bad}")
    with pytest.raises(SchemaError, match="action"):
        ingest_feed_actions(spark, f"{source}/*", out)
    assert not os.path.exists(out)
    ingest_feed_actions(spark, f"{source}/m", out)
    assert spark.read.parquet(out).count() == 2


def test_either_spelling_of_the_recipient_and_a_partition_column_count(spark, scratch):
    rows = message_rows(spark, [(1, 2, "2026-01-05 10:00:00")])
    rows.write.parquet(f"{scratch}/in/a b")
    ingest_message_actions(spark, f"{scratch}/in/a b", f"{scratch}/out")
    rows.write.partitionBy("user_id").parquet(f"{scratch}/by_user")
    ingest_message_actions(spark, f"{scratch}/by_user", f"{scratch}/out2")
    assert spark.read.parquet(f"{scratch}/out2").select("user_id", "receiver_id").first() == (1, 2)
