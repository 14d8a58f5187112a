"""Readers and writers: exact round trips of the log tables through each file format."""

import hashlib
import json
import os

import pandas as pd
from pyspark.sql import functions as F

from loglens.plans import catalog as C
from loglens.sources import files
from loglens.sources import tables as T


def test_headerless_csv_round_trip(spark, base, tmp_path):
    out = str(tmp_path / "csv")
    files.write_headerless_csv(T.log_rows(spark, base), out)
    back = files.read_headerless_csv(spark, out)
    exp = T.log_rows(spark, base).select("timestamp", "source", "message")
    # CSV cannot tell an empty string from a missing one; compare with NULL for both
    def norm(df):
        return df.select("timestamp", "source", F.nullif("message", F.lit("")).alias("message"))
    assert norm(back).exceptAll(norm(exp)).count() == 0
    assert norm(exp).exceptAll(norm(back)).count() == 0


def test_quoted_csv_export_reads_back(spark, base, tmp_path):
    from loglens.plans import jobs
    out = str(tmp_path / "batch")
    counts = jobs.batch_log_analysis(spark, base, out=out).toPandas()
    back = files.read_csv_back(spark, f"{out}/enriched", jobs.ENRICHED_CSV_SCHEMA)
    assert back.count() == counts["count"].sum() == C.enrich_logs(spark, base).count()
    first = open(sorted(p for p in (tmp_path / "batch" / "enriched").iterdir() if p.name.endswith(".csv"))[0]).readline()
    assert first.startswith('"message_id","timestamp"')
    again = jobs.batch_log_analysis(spark, base, out=out).toPandas()
    assert again.equals(counts)


def test_rules_json_matches_rule_table(spark, base, tmp_path):
    rules = pd.read_parquet(f"{base}/category_rules.parquet").sort_values("rule_order")
    doc = {"categories": [{"name": r["name"], "keywords": list(r.keywords) if r.keywords is not None else None,
                           "log_levels": list(r.log_levels) if r.log_levels is not None else None}
                          for _, r in rules.iterrows()]}
    path = tmp_path / "config.json"
    path.write_text(json.dumps(doc, indent=2))
    got = files.read_rules_json(spark, str(path)).toPandas()
    assert list(got.name) == list(rules.name)
    assert list(got.rule_order) == list(range(1, len(rules) + 1))


def test_json_store_sections(spark, base, tmp_path):
    logs = pd.read_parquet(f"{base}/stored_logs.parquet").head(50)
    defs = pd.read_parquet(f"{base}/metric_defs.parquet")
    doc = {"collected_logs": logs.to_dict("records"),
           "metric_definitions": {str(r.metric_id): {"name": r["name"], "regex": r.regex, "type": r.metric_type,
                                                     "threshold": None if pd.isna(r.threshold) else r.threshold}
                                  for _, r in defs.iterrows()},
           "metric_values": []}
    path = tmp_path / "store.json"
    path.write_text(json.dumps(doc))
    sec = files.read_json_store(spark, str(path))
    assert sorted(r.log_hash for r in sec["collected_logs"].collect()) == sorted(logs.log_hash)
    assert sec["metric_definitions"].count() == len(defs)


def test_file_sha256(spark, base, tmp_path):
    lines = pd.read_parquet(f"{base}/collector_lines.parquet").sort_values(["file_path", "line_no"])
    folder = tmp_path / "files"
    folder.mkdir()
    expected = {}
    for i, (fp, g) in enumerate(lines.groupby("file_path")):
        data = "".join(x + "\n" for x in g.line).encode("utf-8")
        (folder / f"f{i}.log").write_bytes(data)
        expected[f"f{i}.log"] = hashlib.sha256(data).hexdigest()
    got = {os.path.basename(r.file_path): r.sha256 for r in files.file_sha256(spark, str(folder)).collect()}
    assert got == expected
    by_table = {r.sha256 for r in C.file_integrity(spark, base).collect()}
    assert by_table == set(expected.values())
