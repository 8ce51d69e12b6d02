"""Estimate topic and table sizes with mergeable sketches to avoid shuffling messages."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.functions.text import decode_utf8
from shelfstream.operators.ordered import Scan, Timeline
from shelfstream.plans.inputs import read_accepted_messages, open_item_topic
from shelfstream.sources.datasets import read_table
from shelfstream.workspace import materialize_measured

# 2^14 registers give a standard error of 0.8% in 8 KB.
_HLL_BITS = 14
_KEY_GROUPS = 64
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1000


def approx_distinct_keys_by_day(messages: DataFrame) -> DataFrame:
    """Return per-day message counts and daily, 7-day and cumulative HyperLogLog key counts."""
    # The sketch ignores empty strings, which are valid keys, so count key hashes instead.
    daily_sketches, metrics = materialize_measured(
        messages.groupBy(F.to_date("sent_at").alias("day")).agg(
            F.count("*").alias("messages"),
            F.hll_sketch_agg(F.xxhash64("key"), _HLL_BITS).alias("sketch"),
        )
    )
    weekly_sketches = (
        daily_sketches.selectExpr("day", "sketch", "explode(sequence(0, 6)) AS age")
        .groupBy(F.expr("date_add(day, age) AS day"))
        .agg(F.hll_union_agg("sketch").alias("week"))
    )
    cumulative_union = Scan(F.col("sketch"), F.hll_union_agg, inclusive=True)
    return (
        Timeline(daily_sketches, [], ["day"], metrics["rows"])
        .scan(daily_sketches, total=cumulative_union)
        .join(weekly_sketches, "day")
        .selectExpr(
            "day",
            "messages",
            "hll_sketch_estimate(sketch) AS day_keys",
            "hll_sketch_estimate(week) AS week_keys",
            "hll_sketch_estimate(total) AS total_keys",
        )
    )


def estimate_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct items written per day, per trailing week and to date."""
    return approx_distinct_keys_by_day(read_accepted_messages(spark, data_dir))


def get_hot_keys(messages: DataFrame, share: float = 0.002) -> DataFrame:
    """Return all keys with more than ``share`` of the keyed messages, and none below half that.

    Counts come from frequent-items sketches, with an error of at most a quarter of that share.
    Keys are hashed into buckets so that no single task has to merge all partial sketches.
    """
    keys = messages.filter("key IS NOT NULL").select(decode_utf8("key").alias("key"))
    total = keys.count()
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(16 / share)
    return (
        keys.groupBy(F.expr(f"pmod(xxhash64(key), {_KEY_GROUPS})"))
        .agg(F.expr(f"approx_top_k(key, {top_k}, {max_items_tracked}) AS top"))
        .selectExpr(
            "inline(top) AS (key, estimated_messages)", f"{total}L AS total_messages"
        )
        .filter(F.col("estimated_messages") >= 0.75 * share * total)
    )


def estimate_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot keys that cause partition skew in the item topic."""
    return get_hot_keys(open_item_topic(spark, data_dir).read())


def compute_message_size_quantiles(messages: DataFrame) -> DataFrame:
    """Return non-null value counts, max size and approximate size quantiles per topic and day."""
    return (
        messages.filter("value IS NOT NULL")
        .selectExpr(
            "topic", "to_date(sent_at) AS day", "bigint(octet_length(value)) AS size"
        )
        .groupBy("topic", "day")
        .agg(
            F.count("*").alias("messages"),
            F.max("size").alias("max_bytes"),
            F.percentile_approx("size", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "sizes"
            ),
        )
        .selectExpr(
            "* EXCEPT (sizes)",
            "sizes[0] AS p50_bytes",
            "sizes[1] AS p90_bytes",
            "sizes[2] AS p99_bytes",
        )
    )


def estimate_message_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message size quantiles to help choose batch and message size limits."""
    return compute_message_size_quantiles(read_table(spark, data_dir, "topic_messages"))
