"""A log written several times over: copies keep times, partitions and bad payloads, and have senders of their own."""

import os
from pathlib import Path

from tests.logfiles import record, write_tables
from tidemark.plans.amplify import amplify_load
from tidemark.plans.ingest import source_replay


def test_keys_follow_the_uids_of_valid_messages(spark, work):
    rows = [{**record(0, 0, "a"), "key": b"a"}, {**record(1, 1, "a"), "key": b"a", "value": None},
            {**record(2, 2, "b"), "key": b"other"}, {**record(3, 3, "c"), "key": b"\xff"}]
    found = {(r.source_offset, r.copy): r for r in amplify_load(spark, write_tables(work, rows), factor=2).collect()}
    assert found[0, 1].key.decode() == found[0, 1].uid == found[1, 1].key.decode()
    assert [bytes(found[i, c].key) for i, c in ((0, 0), (1, 0), (2, 1), (3, 1))] == [b"a", b"a", b"other", b"\xff"]


def test_a_load_log_is_compact_and_in_order(spark, sf0001, work):
    path = os.path.join(work, "log")
    rows = amplify_load(spark, sf0001, factor=50, path=path).count()
    files = list(Path(path).rglob("*.parquet"))
    assert sum(f.stat().st_size for f in files) < 16 * rows
    for file in files:
        offsets = [r.offset for r in spark.read.parquet(str(file)).select("offset").collect()]
        assert offsets == sorted(offsets)
