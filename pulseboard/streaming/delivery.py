"""Delivery of messages to a chat, each exactly once, however often the job stops.

An outbox logs every step of a message: ``claimed`` before its text is handed over, then
``sent``, ``refused`` or, after the last try, ``failed``. A message that is claimed but
has no reply on record was being handed over when the job stopped: the chat is asked
whether it holds it, and only if not is it sent again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "id string, attempt long, state string"


class Channel(Protocol):
    """A chat as seen from a task: both calls run on the executors."""

    def holds(self, ids: list[str]) -> set[str]:
        """Which of these messages it has accepted."""

    def send(self, message_id: str, text: str) -> bool:
        """Hands a message over; False if it is refused."""


class Outbox:
    """The states of all messages, as a log in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str, attempts: int = 3):
        self.spark, self.path, self.attempts = spark, os.path.join(path, "log"), attempts
        spark.createDataFrame([], LOG).write.mode("append").parquet(self.path)

    def append(self, steps: DataFrame, state: str | Column) -> None:
        state = F.lit(state) if isinstance(state, str) else state
        steps.select("id", F.col("attempt").cast("long").alias("attempt"), state.alias("state")).write.mode("append").parquet(self.path)

    def note(self, replies: DataFrame) -> None:
        """Logs what became of messages handed over (id, attempt, accepted)."""
        refused = F.when(F.col("attempt") < self.attempts, "refused").otherwise("failed")
        self.append(replies, F.when(F.col("accepted"), "sent").otherwise(refused))

    def states(self) -> DataFrame:
        """The last state and the number of attempts of every message in the log."""
        log = self.spark.read.schema(LOG).parquet(self.path)
        step = F.struct("attempt", F.col("state") != "claimed")
        return log.groupBy("id").agg(F.max_by("state", step).alias("state"), F.max("attempt").alias("attempts"))


def hand_over(messages: DataFrame, channel: Channel) -> DataFrame:
    """Sends each message (id, attempt, text) that the chat does not hold yet.

    A task that Spark runs again asks first as well, so it repeats nothing.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = channel.holds(batch["id"].tolist())
            accepted = [i in held or channel.send(i, text) for i, text in zip(batch["id"], batch["text"], strict=True)]
            yield batch[["id", "attempt"]].assign(accepted=accepted)

    return messages.select("id", "attempt", "text").mapInPandas(send, "id string, attempt long, accepted boolean")


def deliver(messages: DataFrame, outbox: Outbox, channel: Channel, replies: str) -> None:
    """Brings every message (id, text) to its end: sent, or failed after the last attempt.

    ``replies`` is a folder for the chat's answers of one attempt. They are written before
    they are noted, so that noting them reads them again instead of sending again.
    """
    spark = outbox.spark
    for attempt in range(outbox.attempts + 1):
        known = messages.join(outbox.states(), "id", "left")
        if attempt == 0:  # left over from a stop
            unsettled = known.where("state = 'claimed'").withColumnRenamed("attempts", "attempt")

            def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                for batch in batches:
                    held = channel.holds(batch["id"].tolist())
                    yield batch.assign(accepted=batch["id"].isin(held))

            answers = unsettled.select("id", "attempt").mapInPandas(ask, "id string, attempt long, accepted boolean")
        else:
            open_now = known.where("state IS NULL OR state = 'refused'").select("id", "text", (F.coalesce("attempts", F.lit(0)) + 1).alias("attempt"))
            path = os.path.join(replies, f"claimed-{attempt}")
            open_now.write.mode("overwrite").parquet(path)
            claimed = spark.read.schema("id string, text string, attempt long").parquet(path)
            if claimed.isEmpty():
                return
            outbox.append(claimed, "claimed")
            answers = hand_over(claimed, channel)
        path = os.path.join(replies, f"replies-{attempt}")
        answers.write.mode("overwrite").parquet(path)
        outbox.note(spark.read.schema("id string, attempt long, accepted boolean").parquet(path))


def deliver_stream(messages: DataFrame, outbox: Outbox, channel: Channel, base: str) -> None:
    """Delivers what a stream of messages (id, text) holds now; run it again for more.

    The checkpoint under ``base`` remembers which messages came in. A stop in the middle
    makes the next run see the same batch again, which the outbox then settles.
    """
    def batch(rows: DataFrame, number: int) -> None:
        deliver(rows, outbox, channel, os.path.join(base, "work", str(number)))

    query = messages.writeStream.foreachBatch(batch).option("checkpointLocation", os.path.join(base, "checkpoint"))
    query.trigger(availableNow=True).start().awaitTermination()
