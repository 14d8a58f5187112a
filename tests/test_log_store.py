"""The log store: retention that changes what it returns, stops midway, and batches that read only their own days."""

import pandas as pd
import pytest

from loglens.plans.jobs import LogStore, store_ingest, store_retention

ROW = "log_hash string, timestamp string, source string, message string, ingested_at string"


def test_retention_changes_the_store(spark, base, tmp_path):
    root = str(tmp_path)
    stored = spark.read.parquet(f"{base}/stored_logs.parquet")
    store_ingest(spark, base, root=root)
    store = LogStore(spark, root, stored)
    rows = store.logs().toPandas()
    assert rows.log_hash.is_unique and len(rows) > stored.count()
    got = store_retention(spark, base, 10, 300, 200, root=root).toPandas()
    rows["time"] = pd.to_datetime(rows.timestamp, format="ISO8601", errors="coerce")
    left = rows[rows.time >= rows.time.max() - pd.Timedelta(days=10)]
    exp = left.sort_values(["time", "log_hash"], ascending=[False, True]).head(200)
    assert len(left) > 300 and set(got.log_hash) == set(exp.log_hash) == set(store.logs().toPandas().log_hash)
    # what retention dropped can be stored again, what it kept can't
    again = store_ingest(spark, base, root=root).toPandas()
    assert not set(again.log_hash) & set(got.log_hash)


def test_a_stopped_retention_leaves_the_store(spark, sf01, tmp_path):
    store = LogStore(spark, str(tmp_path), spark.read.parquet(f"{sf01}/stored_logs.parquet"))
    before = store.logs().count()
    store.logs().limit(1).write.parquet(f"{tmp_path}/version=1/start")
    (tmp_path / "version=1" / "start" / "_SUCCESS").unlink()  # as if the writing job had been stopped
    assert store.version == 0 and store.logs().count() == before
    assert 0 < store.retain(1).count() < before and store.version == 1


def test_a_batch_reads_only_its_days(spark, tmp_path, capsys):
    """Made-up rows of two days; the second day's batch must not read the first day's files."""
    store = LogStore(spark, str(tmp_path))
    day = lambda d: spark.createDataFrame([(pd.Timestamp(f"2026-03-0{d} 10:00:00").to_pydatetime(), "svc", str(i)) for i in range(5)], "timestamp timestamp, source string, message string")
    for d in (1, 2):
        assert store.ingest(day(d)).count() == 5
    assert store.ingest(day(2)).count() == 0
    store.logs(days=["2026-03-02"]).explain("formatted")
    assert "PartitionFilters: [day" in capsys.readouterr().out.replace("isnotnull(day#", "day#")
    assert store.logs(days=["2026-03-02"]).count() == 5


@pytest.mark.parametrize("rows", [[], [(None, None, None)] * 3])
def test_rows_without_content(spark, tmp_path, rows):
    store = LogStore(spark, str(tmp_path))
    new = spark.createDataFrame(rows, "timestamp timestamp, source string, message string")
    assert store.ingest(new).count() == min(1, len(rows)) and store.ingest(new).count() == 0
    assert store.retain().count() == 0
