"""Jobs without a reference statement against plain-Python versions on the stored tables."""

from __future__ import annotations

import json
import os
import re
import time

import pyarrow.parquet as pq
import pytest

from tests.compare import compare_rows
from tests.conftest import data_root
from thermocline.plans import csv_reports, index_jobs
from thermocline.streaming import index as stream_index

INTEGER = re.compile(r"^[+-]?[0-9]+$")
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _cells(line: str) -> list[str]:
    out, cell, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        elif ch == "," and not quoted:
            out.append("".join(cell))
            cell = []
        else:
            cell.append(ch)
    out.append("".join(cell))
    return out


def _strip(text: str) -> str:
    return text[:-1] if text.endswith("\r") else text


def _by_line(row):
    return row[0], row[1]


def _expected_replay(folder: str, limit: int = 1_000_000):
    rows = pq.read_table(os.path.join(folder, "csv_lines.parquet")).to_pylist()
    files: dict[str, list] = {}
    for r in rows:
        if r["file_name"].startswith("replay_"):
            files.setdefault(r["file_name"], []).append(r)
    expected = []
    for name, lines in files.items():
        lines.sort(key=lambda r: r["line_no"])
        header = [h.strip(" ") for h in _strip(lines[0]["line"]).lstrip("\ufeff").split(",")]
        data = [(r["line_no"], _strip(r["line"])) for r in lines[1:] if _strip(r["line"]) != ""]
        cells = [(no, [c.strip(" ") for c in _cells(text)][: len(header)]) for no, text in data]
        kinds = []
        for j in range(len(header)):
            values = [c[j] for _, c in cells if j < len(c) and c[j] != ""]
            if values and all(INTEGER.match(v) and -(2**63) <= int(v) < 2**63 for v in values):
                kinds.append("bigint")
            elif values and all(NUMBER.match(v) for v in values):
                kinds.append("double")
            else:
                kinds.append("string")
        for rank, (no, c) in enumerate(cells[:limit]):
            obj = {}
            for j, key in enumerate(header):
                v = c[j] if j < len(c) and c[j] != "" else None
                if v is not None and kinds[j] == "bigint":
                    v = int(v)
                elif v is not None and kinds[j] == "double":
                    v = float(v)
                obj[key] = v
            expected.append((name, no, rank % 2, obj))
    return expected


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_replay_messages_match_plain_python(spark, name):
    folder = os.path.join(data_root(), name)
    got = [(r["file_name"], r["line_no"], r["writer"], json.loads(r["value"]))
           for r in csv_reports.publish_replay_files(spark, folder).collect()]
    expected = _expected_replay(folder)
    got.sort(key=_by_line)
    expected.sort(key=_by_line)
    assert got == expected
    assert all(list(g[3]) == list(e[3]) for g, e in zip(got, expected))


def test_streamed_time_cursor_sync_equals_one_pass(spark):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root(), name)
        streamed = stream_index.stream_time_cursor_sync(spark, folder).drop("indexed_at").collect()
        batch = index_jobs.sync_prediction_index(spark, folder).drop("indexed_at").collect()
        assert not compare_rows(streamed, batch, rel=0.0, abs_tol=0.0)


def test_streamed_polls_equal_sequential_passes(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from thermocline.plans.index_jobs import time_cursor_pass
    from thermocline.plans.index_store import create_index, read_index, write_state
    from thermocline.sources.session import work_folder
    from thermocline.sources.tables import table_stream
    from thermocline.streaming.index import start_time_cursor_sync
    from thermocline.streaming.sinks import run_to_end

    folder = os.path.join(data_root(), "sf0.001")
    log = spark.read.parquet(os.path.join(folder, "prediction_log.parquet"))
    docs = spark.read.parquet(os.path.join(folder, "index_documents.parquet"))
    start = dt.datetime(2021, 2, 10)
    cuts = list(log.select(F.percentile_approx("seq", [0.25, 0.5, 0.75])).first()[0])
    bounds = list(zip([-1, *cuts], [*cuts, 2**62]))
    parts = work_folder(spark, "test_polls")
    for lo, hi in bounds:
        log.where((F.col("seq") > lo) & (F.col("seq") <= hi)).coalesce(1).write.mode("append").parquet(parts)
        time.sleep(1.1)  # the file source takes files in modification order
    root = work_folder(spark, "test_polls_stream")
    create_index(docs, f"{root}/index")
    write_state(spark, f"{root}/state", "timestamp", start, None)
    run_to_end(start_time_cursor_sync(spark, table_stream(spark, parts, log.schema, 1), f"{root}/index",
                                      f"{root}/state", f"{root}/checkpoint"))
    passes = work_folder(spark, "test_polls_batch")
    create_index(docs, f"{passes}/index")
    cursor = start
    for _, hi in bounds:
        cursor = time_cursor_pass(spark, log.where(F.col("seq") <= hi), f"{passes}/index", f"{passes}/state", cursor)["next_cursor"]
    streamed = read_index(spark, f"{root}/index").drop("indexed_at").collect()
    batch = read_index(spark, f"{passes}/index").drop("indexed_at").collect()
    assert not compare_rows(streamed, batch, rel=0.0, abs_tol=0.0)
    assert spark.read.parquet(f"{root}/state").first()["last_value"] == cursor


def test_cell_split_matches_plain_python(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st
    from pyspark.sql import functions as F

    from thermocline.functions.csvtext import csv_cells

    lines = st.text(alphabet='a1,". ', max_size=24)

    @settings(max_examples=10, deadline=None)
    @given(st.lists(lines, min_size=1, max_size=40))
    def check(batch):
        df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, line string")
        got = {r["i"]: r["c"] for r in df.select("i", csv_cells(F.col("line")).alias("c")).collect()}
        assert [got[i] for i in range(len(batch))] == [_cells(t) for t in batch]

    check()
