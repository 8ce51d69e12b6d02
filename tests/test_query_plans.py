"""Tests for the physical plan properties that job performance depends on at scale."""

from __future__ import annotations

import pytest

from shelfstream.catalog.documents import to_item_messages
from shelfstream.catalog.records import (
    validate_records,
    filter_data_lines,
    parse_records,
)
from shelfstream.plans.catalog import quality, storefront
from shelfstream.plans.ingest import publishing
from shelfstream.plans.table import checks, reads
from shelfstream.plans.topic import estimates, inspection
from shelfstream.sources.datasets import read_table
from tests.support import get_physical_plan, settings


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    limit_keys = (
        "spark.sql.debug.maxToStringFields",
        "spark.sql.maxMetadataStringLength",
    )
    with settings(spark, dict.fromkeys(limit_keys, "100000")):
        yield


def test_line_to_message_conversion_avoids_shuffles_and_python_udfs(spark, shop):
    records_df = filter_data_lines(read_table(spark, shop.path, "feed_lines"))
    plan = get_physical_plan(to_item_messages(parse_records(records_df)))
    assert "Exchange hashpartitioning" not in plan and "Python" not in plan
    assert plan.count("from_csv(") == 1


def test_filtering_on_validation_errors_parses_csv_once(spark, shop):
    validated_df = validate_records(read_table(spark, shop.path, "feed_lines"))
    assert (
        get_physical_plan(validated_df.filter("reason IS NULL")).count("from_csv(") == 1
    )


def test_round_trip_encodes_and_decodes_once(spark, shop):
    plan = get_physical_plan(publishing.round_trip_item_rows(spark, shop.path))
    assert plan.count("StructsToJsonEvaluator(") == plan.count("from_json(") == 1


@pytest.mark.parametrize(
    "job", [inspection.inspect_topics, quality.flag_field_presence]
)
def test_map_only_jobs_do_not_shuffle(spark, shop, job):
    assert "Exchange" not in get_physical_plan(job(spark, shop.path))


def test_current_items_use_column_pruning_and_partial_aggregation(spark, shop):
    plan = get_physical_plan(storefront.build_image_manifest(spark, shop.path))
    assert "ReadSchema: struct<row_id:bigint,_id:string,Images:string>" in plan
    assert "partial_max_by" in plan


def test_topic_filter_is_pushed_down_to_file_scan(spark, shop):
    plan = get_physical_plan(estimates.estimate_hot_keys(spark, shop.path))
    assert "EqualTo(topic,itemDetail)" in plan
    assert "ReadSchema: struct<topic:string,key:binary>" in plan


def test_table_scan_does_not_reparse_json(spark, shop):
    assert (
        "json"
        not in get_physical_plan(reads.scan_document_table(spark, shop.path)).lower()
    )


def test_reconciliation_uses_no_joins(spark, shop):
    assert "Join" not in get_physical_plan(
        checks.reconcile_table_with_topic(spark, shop.path)
    )
