"""Landing-file ingest, schema drift rescue and the dimension refresh."""

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rillet import schemas
from rillet.operators.schema import rescue_columns
from rillet.sources.landing import ingest_landing, read_bronze, register_bronze
from rillet.sources.snapshot import refresh_dimension
from tests.rows import bronze_df, bronze_row

BRONZE_DATA = [f.name for f in schemas.BRONZE.fields if f.name != "_bronze_loaded_at"]


def _landing_table(spark, rows):
    return bronze_df(spark, rows).select(*schemas.LANDING.names).toArrow()


def _land(spark, landing, name, rows, day="2024-01-31", hour=0):
    folder = f"{landing}/dt={day}/hour={hour}"
    os.makedirs(folder, exist_ok=True)
    pq.write_table(_landing_table(spark, rows), f"{folder}/{name}.parquet")


def test_ingest_is_incremental(spark):
    root = tempfile.mkdtemp(prefix="rillet-ingest-")
    landing, bronze, ckpt = f"{root}/landing", f"{root}/bronze", f"{root}/ckpt"
    _land(spark, landing, "f1", [bronze_row(id=1), bronze_row(id=1)])
    _land(spark, landing, "f2", [bronze_row(id=2)], hour=3)
    ingest_landing(spark, landing, bronze, ckpt)
    first = read_bronze(spark, bronze)
    assert first.count() == 3
    assert sorted((r.id, r.hour) for r in first.collect()) == [(1, 0), (1, 0), (2, 3)]
    assert first.filter(F.col("_rescued_data").isNotNull() | F.col("_bronze_loaded_at").isNull()).count() == 0
    ingest_landing(spark, landing, bronze, ckpt)
    assert read_bronze(spark, bronze).count() == 3
    _land(spark, landing, "f3", [bronze_row(id=3)], day="2024-02-01")
    ingest_landing(spark, landing, bronze, ckpt)
    out = read_bronze(spark, bronze)
    assert out.count() == 4 and out.filter("id = 3").first().dt == dt.date(2024, 2, 1)


def test_rescue_rules(spark):
    # Made-up producer rows on a drifted schema.
    rows = [("abc", "t", "a comment", ["x"]), ("12", "t", None, None), ("-7", "t", None, []),
            ("1e9", "t", None, None), (None, "t", None, None), ("99999999999999999999", "t", None, None)]
    df = spark.createDataFrame(rows, "id string, type string, comment string, tags array<string>")
    target = schemas.BRONZE.__class__([f for f in schemas.BRONZE.fields
                                        if f.name in ("id", "type", "bot", "_rescued_data")])
    out = [(r.id, r.bot, None if r._rescued_data is None else json.loads(r._rescued_data))
           for r in rescue_columns(df, target).collect()]
    assert out == [
        (None, None, {"id": "abc", "comment": "a comment", "tags": ["x"]}),
        (12, None, None),
        (-7, None, {"tags": []}),
        (None, None, {"id": "1e9"}),
        (None, None, None),
        (None, None, {"id": "99999999999999999999"}),
    ]


def test_drifted_files_are_ingested_with_rescue(spark):
    root = tempfile.mkdtemp(prefix="rillet-drift-")
    landing = f"{root}/landing"
    _land(spark, landing, "old", [bronze_row(id=1)])
    folder = f"{landing}/dt=2024-01-31/hour=0"
    newer = _landing_table(spark, [bronze_row(id=2)]).drop_columns(["bot", "id"])
    newer = newer.append_column("id", pa.array(["abc"])).append_column("comment", pa.array(["hi"]))
    newer = newer.append_column("tags", pa.array([None], type=pa.list_(pa.string())))
    pq.write_table(newer, f"{folder}/new.parquet")
    ingest_landing(spark, landing, f"{root}/bronze", f"{root}/ckpt")
    got = sorted(((r.id, r.bot, r._rescued_data and json.loads(r._rescued_data))
                  for r in read_bronze(spark, f"{root}/bronze").collect()), key=str)
    assert got == sorted([(1, False, None), (None, None, {"id": "abc", "comment": "hi"})], key=str)


def test_any_clash_of_types_is_rescued(spark):
    root = tempfile.mkdtemp(prefix="rillet-clash-")
    landing, bronze = f"{root}/landing", f"{root}/bronze"
    _land(spark, landing, "a", [bronze_row(id=1)])
    folder = f"{landing}/dt=2024-01-31/hour=0"
    plain = _landing_table(spark, [bronze_row(id=2)]).drop_columns(["title", "bot", "meta", "length"])
    # Made-up drift: a number for a flag, a list for a struct, a struct with an unknown and a clashing member.
    odd = (plain.append_column("title", pa.array([7])).append_column("bot", pa.array([dt.date(2024, 1, 2)]))
           .append_column("meta", pa.array([["x"]])).append_column("length", pa.array([{"old": "ten", "new": "5", "kept": 1}])))
    pq.write_table(odd, f"{folder}/b.parquet")
    pq.write_table(plain, f"{folder}/c.parquet")
    ingest_landing(spark, landing, bronze, f"{root}/ckpt")
    register_bronze(spark, bronze, "bronze_clash")
    rows = spark.table("bronze_clash").filter("id = 2").orderBy("title").collect()
    assert [r.title for r in rows] == [None, "7"] and rows[0]._rescued_data is None
    assert (rows[1].bot, rows[1].meta, rows[1].length.old, rows[1].length.new) == (None, None, None, 5)
    assert json.loads(rows[1]._rescued_data) == {"bot": "2024-01-02", "meta": ["x"], "length": {"old": "ten", "kept": 1}}
    assert dict(spark.sql("SHOW TBLPROPERTIES bronze_clash").collect())["layer"] == "bronze"
    spark.sql("DROP TABLE bronze_clash")


def test_dimension_refresh_replaces_rows(spark):
    root = tempfile.mkdtemp(prefix="rillet-dim-")
    os.makedirs(f"{root}/json")
    with open(f"{root}/json/a.json", "w") as f:
        f.write(json.dumps({"wiki_code": "w1", "language_name": "L", "project_type": "p",
                            "is_closed": False, "_snapshot_fetched_at": "2026-03-01T23:00:05Z"}) + "\n")
        f.write(json.dumps({"wiki_code": "w2", "language_name": None, "project_type": None,
                            "is_closed": None, "_snapshot_fetched_at": "n/a"}) + "\n")
    first = refresh_dimension(spark, f"{root}/json", f"{root}/dim").collect()
    second = refresh_dimension(spark, f"{root}/json", f"{root}/dim").collect()
    assert len(first) == len(second) == 2
    fetched = {r.wiki_code: r._snapshot_fetched_at for r in second}
    assert fetched == {"w1": dt.datetime(2026, 3, 1, 23, 0, 5), "w2": None}
