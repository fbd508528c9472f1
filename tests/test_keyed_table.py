"""A keyed table stays whole wherever an upsert stops."""

from __future__ import annotations

import pytest

from thermocline.sources.keyed_table import KeyedTable
from thermocline.sources.session import work_folder

COLUMNS = "site string, day_text string, value double, version bigint, writer string"


def _table(spark, name: str) -> KeyedTable:
    schema = spark.createDataFrame([], COLUMNS).schema
    return KeyedTable(work_folder(spark, name), schema, ("site", "day_text"), ("version", "writer"), "try_cast(day_text as date)")


def _rows(table: KeyedTable, spark) -> set[tuple]:
    rows = [tuple(row) for row in table.read(spark).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_greatest_order_columns_win_whatever_the_order_of_upserts(spark):
    writes = [
        ("a", "2021-03-01", 1.0, 1, "x"), ("a", "2021-03-01", 2.0, 1, "y"), ("a", "2021-03-01", 3.0, None, "z"),
        ("b", "2021-03-01", 4.0, 2, "x"), ("a", "2021-03-02", None, 3, "x"), ("a", "soon", 5.0, 1, "x"), (None, None, 6.0, 1, "x"),
    ]
    expected = {writes[1], *writes[3:]}
    for number, batches in enumerate(([writes], [writes[:1], writes[1:]], [[row] for row in reversed(writes)] + [writes])):
        table = _table(spark, f"keyed-{number}")
        table.create(spark.createDataFrame([], COLUMNS))
        assert _rows(table, spark) == set()
        for batch in batches:
            table.upsert(spark, spark.createDataFrame(batch, COLUMNS))
        assert _rows(table, spark) == expected


@pytest.mark.parametrize("step", ["_write", "_commit"])
def test_a_stop_leaves_the_earlier_table(spark, monkeypatch, step):
    table = _table(spark, "stopped")
    first, second = ("a", "2021-03-01", 1.0, 1, "x"), ("a", "2021-03-01", 2.0, 2, "x")
    table.create(spark.createDataFrame([first], COLUMNS))
    whole = getattr(KeyedTable, step)

    def stopped(self, *args):
        if step == "_write":
            whole(self, *args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, step, stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            table.upsert(spark, spark.createDataFrame([second], COLUMNS))
    assert _rows(table, spark) == {first}
    table.upsert(spark, spark.createDataFrame([second], COLUMNS))
    assert _rows(table, spark) == {second}


def test_a_reader_keeps_its_snapshot(spark):
    table = _table(spark, "readers")
    table.create(spark.createDataFrame([("a", "2021-03-01", 1.0, 1, "x")], COLUMNS))
    earlier = table.read(spark)
    table.upsert(spark, spark.createDataFrame([("a", "2021-03-01", 2.0, 2, "x")], COLUMNS))
    assert [row["value"] for row in earlier.collect()] == [1.0]
    table.create(spark.createDataFrame([("b", "2021-03-05", 3.0, 1, "x")], COLUMNS))
    assert _rows(table, spark) == {("b", "2021-03-05", 3.0, 1, "x")}
