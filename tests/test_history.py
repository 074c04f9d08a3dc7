"""The offers history against a plain version, merged in any portions and in any order (figures are made up)."""

from __future__ import annotations

import datetime as dt
import random
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from builders import COLLECTED, offer, raw_records
from labourlens.plans import history
from labourlens.sinks.tableset import TableSet

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 1, 1)


def made_up_deliveries(seed: int) -> dict[int, list]:
    """Records of seven deliveries: cells that stay, change, vanish, return and repeat."""
    rng = random.Random(seed)
    deliveries = {}
    for delivery in range(1, 8):
        records = []
        for code in ("01", "2A", "59"):
            for contract in (None, "Durable"):
                for _ in range(rng.choice([0, 1, 1, 1, 2])):
                    records.append(offer(code, "2023-01", COLLECTED, contract, rng.choice([1, 1, None, 2])))
        deliveries[delivery] = records + [offer(None, "2023-01", COLLECTED, None, 5), offer("01", "2023-1", COLLECTED, None, 9), "no object"]
    deliveries[4] = ["no object"]
    return deliveries


def expected(deliveries: dict[int, list]) -> list[tuple]:
    cells: dict[tuple, dict[int, int | None]] = {}
    for delivery, records in deliveries.items():
        for record in records:
            if isinstance(record, dict) and record["code_departement"] and record["date"] == "2023-01":
                figures = cells.setdefault((record["code_departement"], record["type_d_emploi"]), {})
                old, new = figures.get(delivery), record["nombre_d_offres_d_emploi"]
                figures[delivery] = max((v for v in (old, new) if v is not None), default=None)
    rows, last = [], max(deliveries)
    for cell, figures in cells.items():
        for delivery in sorted(figures):
            if delivery - 1 in figures and figures[delivery - 1] == figures[delivery]:
                continue
            end = delivery
            while end in figures and figures[end] == figures[delivery]:
                end += 1
            rows.append((*cell, figures[delivery], delivery, START + delivery * DAY, None if end > last else START + end * DAY, end > last))
    return sorted(rows, key=str)


def stored(tables: TableSet) -> list[tuple]:
    columns = ["code_departement", "type_d_emploi", history.FIGURE, "delivery_id", "valid_from", "valid_to", "is_current"]
    return sorted((tuple(r) for r in history.read_history(tables).select(*columns).collect()), key=str)


@pytest.mark.parametrize("portions", [[[1, 2, 3, 4, 5, 6, 7]], [[1], [2, 3], [3, 4], [5, 6, 7]], [[2, 5], [7, 1], [3, 4, 6], [6]]])
def test_history_is_the_same_however_deliveries_come(spark, tmp_path, portions):
    made = made_up_deliveries(len(portions))
    frames = {d: raw_records(spark, records, d, START + d * DAY, 100 * d) for d, records in made.items()}
    tables, merged = TableSet(spark, str(tmp_path)), set()
    for portion in portions:
        new = history.merge_deliveries(tables, reduce(DataFrame.unionByName, [frames[d] for d in portion]))
        assert new == len(set(portion) - merged)
        merged |= set(portion)
        if merged == {1, 2, 3}:
            assert stored(tables) == expected({d: made[d] for d in merged})
    assert stored(tables) == expected(made)
    before = tables.parts()
    assert history.merge_deliveries(tables, frames[3]) == 0
    assert tables.parts() == before
    rejected = tables.read(history.REJECTED).groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in rejected} == {"bad_month": 6, "bad_json": 7}


def test_a_change_shows_only_when_it_is_complete(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    assert tables.read("a") is None
    for value in (1, 2):
        change = tables.change()
        spark.range(value, value + 1).write.parquet(change.append_to("a"))
        spark.range(value, value + 1).write.parquet(change.replace("b"))
        held = tables.parts()
        assert held == TableSet(spark, str(tmp_path)).parts() and len(held.get("a", [])) == value - 1
        change.commit()
    spark.range(9).write.parquet(tables.change().append_to("a"))  # a run that stopped here
    assert sorted(r["id"] for r in tables.read("a").collect()) == [1, 2]
    assert [r["id"] for r in tables.read("b").collect()] == [2]
