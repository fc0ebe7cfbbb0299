"""Landed ticker responses into topic records, as a stream that neither loses nor repeats one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spreadlens.operators import feeds
from spreadlens.plans import batch as plans
from spreadlens.sources.sinks import write_partitions
from spreadlens.streaming.ingest import BATCH_COLUMN, write_batch

#: Responses land up to half an hour out of order. A copy, or a rate, that comes later is not waited for.
LANDING_DELAY = "35 minutes"
#: A quote and its rate are fetched in one call, so their times are close.
SAME_CALL = "INTERVAL 1 MINUTE"


def judged_stream(responses: DataFrame, markets: DataFrame, delay: str = LANDING_DELAY) -> DataFrame:
    """Judged quotes from a stream of responses, each once, as :func:`feeds.judged_responses` gives them in batch.

    Bithumb's quotes wait for the KRW-USDT rate of their poll, which may land in another batch.
    One whose rate never comes is rejected once the watermark has passed it.
    """
    parsed = feeds.parse_responses(responses.withWatermark("fetched_at", delay)).dropDuplicatesWithinWatermark(["poll_id", "market"])
    quotes = parsed.where(~F.col("is_rate"))
    rates = parsed.where("is_rate and rate is not null").select(
        F.col("poll_id").alias("rate_poll"), F.col("fetched_at").alias("rate_time"), F.col("rate").alias("fx"))
    together = (F.col("poll_id") == F.col("rate_poll")) & F.expr(
        f"rate_time BETWEEN fetched_at - {SAME_CALL} AND fetched_at + {SAME_CALL}")
    in_krw = quotes.where("exchange_name = 'Bithumb'").join(rates, together, "left").drop("rate_poll", "rate_time")
    others = quotes.where("exchange_name is distinct from 'Bithumb'").withColumn("fx", F.lit(None).cast("double"))
    return feeds.judge(in_krw.unionByName(others), markets)


def start_publishing(responses: DataFrame, markets: DataFrame, topics: str, rejects: str, checkpoint: str,
                     available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Publish tick records of tracked markets to a file-backed topic store, and write the rejected responses aside.

    Every batch has its own folders, so a retried batch replaces what it has written before.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        judged = batch.persist()
        try:
            records = plans.responses_to_topics(judged, markets).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
            write_partitions(records, topics, "topic", BATCH_COLUMN)
            refused = judged.where("reason is not null").select("poll_id", "exchange_name", "market", F.col("fetched_at").alias("timestamp"), "reason")
            write_batch(refused, batch_id, rejects)
        finally:
            judged.unpersist()

    writer = judged_stream(responses, markets).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
