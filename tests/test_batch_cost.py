"""A small batch of a stateful job costs little, however much the job has seen before."""

from __future__ import annotations

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfstream.plans.catalog import changes, variations
from shelfstream.plans.ingest import publishing
from shelfstream.plans.table import reads, serving
from shelfstream.plans.topic import monitors
from shelfstream.sources.datasets import TABLE_SCHEMAS
from shelfstream.sources.journal import Journal
from shelfstream.streaming.history import BUCKET_ROWS_SETTING
from tests.support import settings

HISTORY_ROW_COUNT = 3000
_DOCUMENT_SQL = """concat('{"_id":"', id, '","name":"n', id, '","RegularPrice":1}')"""
_NOON_SQL = "'2024-03-01 12:00'"

# The fields of row number ``id``, in which every row has a key of its own. Others are null.
COLUMN_EXPRESSIONS = {
    "item_rows": {"row_id": "id", "_id": "id", "SKU": "id", "Parent": "-1 - id"},
    "product_updates": {"update_id": "id", "PRODUCTID": "id", "changed_at": _NOON_SQL},
    "stored_documents": {"key": "id", "value": _DOCUMENT_SQL},
    "topic_messages": {
        **{
            "topic": "'itemDetail'",
            "partition_no": "0",
            "offset_no": "id",
            "sent_at": _NOON_SQL,
        },
        **{"key": "string(id)", "value": _DOCUMENT_SQL},
    },
}
JOBS = {
    publishing.publish_first_arrivals: ["item_rows"],
    changes.maintain_live_catalog_counts: ["item_rows"],
    variations.hold_variations_for_parent: ["item_rows"],
    monitors.alert_price_jumps: ["topic_messages"],
    monitors.drop_resent_messages: ["topic_messages"],
    monitors.flag_late_messages: ["topic_messages"],
    monitors.match_updates_to_messages: ["topic_messages", "product_updates"],
    reads.enrich_product_updates: ["product_updates", "stored_documents"],
    serving.maintain_search_index: ["topic_messages", "stored_documents"],
}


def deliver(spark, folder, tables: list[str], start: int, end: int) -> None:
    for table in tables:
        columns = [
            F.expr(COLUMN_EXPRESSIONS[table].get(field.name, "NULL"))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(TABLE_SCHEMAS[table])
        ]
        rows = spark.range(start, end, numPartitions=1).select(*columns)
        rows.write.mode("append").parquet(f"{folder}/{table}.parquet")


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_one_new_row_reads_a_small_part_of_the_past(spark, tmp_path, monkeypatch, job):
    reads_so_far = []
    during_the_batch = []
    touched_state = []
    read_folders = Journal.read_folders
    await_termination = StreamingQuery.awaitTermination

    def counted_read(journal, paths):
        rows = read_folders(journal, paths)
        files = (pq.read_metadata(urlparse(file).path) for file in rows.inputFiles())
        reads_so_far.append(sum(file.num_rows for file in files))
        return rows

    def observed_termination(query):
        await_termination(query)
        during_the_batch.extend(reads_so_far)
        touched_state.extend(query.lastProgress.stateOperators)

    with settings(spark, {BUCKET_ROWS_SETTING: "200"}):
        deliver(spark, tmp_path, JOBS[job], 0, HISTORY_ROW_COUNT)
        job(spark, str(tmp_path), output=f"{tmp_path}/output")
        deliver(spark, tmp_path, JOBS[job], HISTORY_ROW_COUNT, HISTORY_ROW_COUNT + 1)
        monkeypatch.setattr(Journal, "read_folders", counted_read)
        monkeypatch.setattr(StreamingQuery, "awaitTermination", observed_termination)
        job(spark, str(tmp_path), output=f"{tmp_path}/output")

    assert any(during_the_batch) or touched_state
    assert max(during_the_batch, default=0) < HISTORY_ROW_COUNT / 4
    for state in touched_state:
        assert (state.numRowsTotal, state.numRowsUpdated) == (HISTORY_ROW_COUNT + 1, 1)
        assert state.customMetrics["rocksdbGetCount"] < 10
