"""The ML pipeline agrees with the closed-form fit; file sources and splits behave.

File contents below are made up for the test.
"""

from __future__ import annotations

import os

import numpy as np
import pytest

from thermocline.operators.pipeline import fit_pipeline, load_pipeline, save_pipeline
from thermocline.operators.ridge import fit_ridge
from thermocline.operators.sampling import head_rows, round_robin_shard, train_test_split
from thermocline.sources.files import csv_as_lines, csv_scan_typed
from thermocline.sources.session import work_folder


def _rows(spark):
    rng = np.random.default_rng(11)
    epoch = 1.6e9 + rng.uniform(0, 86400, 300)
    temp_f = rng.uniform(55, 80, 300)
    device = rng.choice([1.00337e15, 1.04303e15, 9.31725e15], 300)
    temp_c = (temp_f - 32) * 5 / 9 + rng.normal(0, 0.2, 300)
    data = [(float(a), float(b), float(c), float(d)) for a, b, c, d in zip(epoch, temp_f, device, temp_c)]
    return spark.createDataFrame(data, "timestamp_epoch double, temp_f double, device_id double, temp_c double")


def test_pipeline_matches_closed_form_and_reloads(spark):
    df = _rows(spark)
    features = ["timestamp_epoch", "temp_f", "device_id"]
    model = fit_pipeline(df, features)
    fit = fit_ridge(df, features).first()
    coefficients = model.stages[-1].coefficients.toArray()
    np.testing.assert_allclose(coefficients, fit["weights"], rtol=1e-6)
    path = work_folder(spark, "test_pipeline")
    save_pipeline(model, path)
    again = load_pipeline(path).transform(df).select("prediction").collect()
    first = model.transform(df).select("prediction").collect()
    assert [r[0] for r in again] == pytest.approx([r[0] for r in first], rel=1e-12)


def test_key_split_is_disjoint_complete_and_stable(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    train, test = train_test_split(df, key="k", seed=3)
    assert train.count() + test.count() == 5000
    assert train.join(test, "k").count() == 0
    assert 350 < test.count() < 650
    again = train_test_split(df.repartition(7), key="k", seed=3)[1]
    assert sorted(r[0] for r in again.collect()) == sorted(r[0] for r in test.collect())


def test_head_rows_and_shards(spark):
    df = spark.range(100).withColumnRenamed("id", "seq")
    assert [r[0] for r in head_rows(df, 3, ["seq"]).collect()] == [0, 1, 2]
    shards = round_robin_shard(df, 2, "seq").groupBy("writer").count().collect()
    assert {r["writer"]: r["count"] for r in shards} == {0: 50, 1: 50}


def test_csv_files(spark):
    folder = work_folder(spark, "test_csv")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "upload_a.csv"), "w", newline="") as f:
        f.write("timestamp_utc,timestamp_epoch,temp_f,temp_c,device_id\r\n")
        f.write("5/9/2022 14:21,      1652106071,   81.5,   27.5, 4.40213E+15\r\n")
        f.write("5/9/2022 14:37,      1652107052,   warm,   27.2, 4.40213E+15\r\n")
        f.write("5/9/2022 14:52,      1652107920,   59d,   NaN, 4.40213E+15\r\n")
    typed = csv_scan_typed(spark, folder).orderBy("timestamp_epoch").collect()
    assert typed[0]["temp_f"] == 81.5 and typed[0]["device_id"] == 4.40213e15
    assert typed[1]["temp_f"] is None and typed[1]["temp_c"] == 27.2
    assert typed[2]["temp_f"] is None and typed[2]["temp_c"] is None
    lines = csv_as_lines(spark, folder).orderBy("line_no").collect()
    assert [r["line_no"] for r in lines] == [1, 2, 3, 4]
    assert lines[1]["line"].startswith("5/9/2022 14:21")


def test_csv_lines_keep_order_across_splits(spark):
    folder = work_folder(spark, "test_csv_split")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "replay_big.csv"), "w") as f:
        for i in range(20000):
            f.write(f"line {i:06d},{i}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = csv_as_lines(spark, folder)
        rows = lines.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 20000
    assert all(r["line"] == f"line {r['line_no'] - 1:06d},{r['line_no'] - 1}" for r in rows)


def test_command_line_runs_a_job(spark, small_folder):
    from thermocline import cli

    out = work_folder(spark, "test_cli")
    cli.main(["device_summary", small_folder, "--out", out])
    assert spark.read.parquet(out).count() > 0
    assert cli.find_job("sync_prediction_index").__name__ == "sync_prediction_index"
    with pytest.raises(SystemExit):
        cli.find_job("store")


def test_csv_files_round_trip_the_stored_lines(spark, small_folder):
    import pyarrow.parquet as pq

    rows = pq.read_table(os.path.join(small_folder, "csv_lines.parquet")).to_pylist()
    folder = work_folder(spark, "test_csv_round_trip")
    os.makedirs(folder, exist_ok=True)
    by_file: dict[str, list] = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append(r)
    for name, lines in by_file.items():
        lines.sort(key=lambda r: r["line_no"])
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write("".join(r["line"] + "\n" for r in lines))
    got = sorted(
        (os.path.basename(r["file_name"]), r["line_no"], r["line"].rstrip("\r"))
        for r in csv_as_lines(spark, folder).collect()
    )
    want = sorted((r["file_name"], r["line_no"], r["line"].rstrip("\r")) for r in rows)
    assert got == want


def test_kafka_shaped_rows_map_to_the_topic_schema(spark):
    import datetime as dt

    from thermocline.sources.topic import TOPIC_SCHEMA, folder_batch

    path = work_folder(spark, "test_kafka_shape")
    rows = [(None, b'{"temp_f":1}', "t", 3, 7, dt.datetime(2021, 2, 1), 0, "extra")]
    spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int, other string"
    ).write.parquet(path)
    df = folder_batch(spark, path)
    assert df.schema == TOPIC_SCHEMA
    assert df.first()["timestamp_type"] == 0
