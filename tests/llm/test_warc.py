"""Archives give back every page, and damaged ones are refused."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from recruitflow.llm.warc import linked_payloads, members, parse, read_archives, record, write_archives
from recruitflow.session import session_settings


def test_round_trip(spark, scratch_dir):
    # Made-up pages: copies, odd addresses, an empty and a null body, a very long one.
    pages = [(1, "http://a.example/x y", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "u\r\nv", "<p>é</p>"),
             (3, "http://b.example", ""), (4, "http://b.example/2", None), (5, "c", "x" * 3_000_000),
             (6, "d", "\r\n\r\nWARC/1.1\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    for least in (0, 5):
        folder = f"{scratch_dir}/archives-{least}"
        found = read_archives(write_archives(table, folder, revisit_bytes=least), folder).collect()
        rows = {int(r.page_id): r for r in found}
        assert sorted(rows) == sorted(p[0] for p in pages) and len(found) == len(pages)
        for number, _, html in pages:
            body, row = (html or "").encode(), rows[number]
            same = [p[0] for p in pages if (p[2] or "") == (html or "")]
            revisit = len(body) >= least and number != max(same)
            assert row.payload_bytes == len(body)
            assert row.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
            assert (row.record_type, row.refers_to) == (("revisit", str(max(same))) if revisit
                                                        else ("response", None))
            assert row.payload == (None if revisit else body)
    assert read_archives(write_archives(table.limit(0), folder), folder).count() == 0


def test_damaged_records_are_refused():
    data = record("1", "u", b"body", None, "2024-01-01T00:00:00Z")
    assert parse(data)["payload"] == b"body"
    for damaged in (data.replace(b"body", b"bodx"), data[:-5], data + b"x"):
        with pytest.raises(ValueError):
            parse(damaged)
    packed = gzip.compress(data) * 3
    pieces = [packed[i:i + 7] for i in range(0, len(packed), 7)]
    assert list(members(iter(pieces))) == [data] * 3
    with pytest.raises(ValueError):
        list(members(iter(pieces[:-2])))


def test_archives_are_read_in_parallel_and_a_common_payload_is_split(spark, scratch_dir):
    pages = spark.range(4000).selectExpr(
        "id page_id", "'http://a.example' url",
        "if(id % 4 = 0, concat('<p>', id), repeat('<p>the same page again', 40)) html").repartition(12)
    listed = write_archives(pages, scratch_dir)
    count = listed.count()
    assert count >= 4
    read_by = read_archives(listed, scratch_dir).groupBy(F.spark_partition_id()).count().count()
    assert read_by > count // 2
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k"}
    with session_settings(spark, settings):
        joined = linked_payloads(pages)
        assert len(joined.collect()) == 4000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
