"""Empty silver tables, text with a final line feed, odd intervals, hot values and long chains."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet import schemas
from rillet.functions.text import is_ip_address
from rillet.functions.time import parse_iso_timestamp
from rillet.operators.graph import linked_components
from rillet.operators.percentiles import exact_percentiles
from rillet.operators.reports import watermark_lag
from rillet.operators.schema import enforce_not_null, strict_bigint
from rillet.plans.maintenance import full_refresh, publish_layers
from rillet.plans.silver import silver_valid_job, valid_from_bronze
from rillet.settings import Settings
from rillet.streaming.layers import follow_bronze
from rillet.streaming.silver import FlowPaths, read_table_rows
from tests.rows import bronze_df, bronze_row


def test_text_must_end_with_the_pattern(spark):
    row = spark.createDataFrame([("2026-03-02T10:00:00Z\n", "12\n", "::ffff:1.2.3.4", "1.2.3.4\n", "64:ff9b::1.2.3.4")]).select(
        parse_iso_timestamp("_1"), strict_bigint("_2"), is_ip_address("_3"), is_ip_address("_4"), is_ip_address("_5")).first()
    assert tuple(row) == (None, None, True, False, True)


@pytest.mark.parametrize("rejected", [True, False])
def test_refreshed_tables_may_be_empty_and_go_on(spark, tmp_path, rejected):
    def land(*keys):
        rows = [bronze_row(_event_id=k, title=None if rejected else "t") for k in keys]
        bronze_df(spark, rows).write.mode("append").parquet(bronze)

    bronze = str(tmp_path / "bronze")
    land("a", "b")
    layers = full_refresh(spark, bronze, str(tmp_path), Settings())
    empty, full = ("valid", "rejected") if rejected else ("rejected", "valid")
    assert spark.table(f"rillet_silver_{empty}").count() == 0 and spark.table(f"rillet_silver_{full}").count() == 2
    land("c", *([] if rejected else ["a"]))
    follow_bronze(spark, bronze, layers, Settings())
    publish_layers(spark, layers)
    assert sorted(r._event_id for r in spark.table(f"rillet_silver_{full}").collect()) == ["a", "b", "c"]
    assert spark.table(f"rillet_silver_{empty}").count() == 0


def test_refreshed_table_is_the_valid_table(spark, sf001, tmp_path):
    full_refresh(spark, sf001, str(tmp_path), Settings(), glob="change_events.parquet")
    columns = [c for c in schemas.VALID.names if c != "_silver_loaded_at"]
    rebuilt, built = spark.table("rillet_silver_valid").select(columns), silver_valid_job(spark, sf001).select(columns)
    assert rebuilt.exceptAll(built).count() == 0 and built.exceptAll(rebuilt).count() == 0 and built.count() > 5000


def test_unreadable_table_is_an_error(spark, tmp_path):
    paths = FlowPaths(str(tmp_path))
    assert read_table_rows(spark, paths.valid, schemas.VALID).count() == 0
    (tmp_path / "valid").mkdir()
    (tmp_path / "valid" / "part-0.parquet").write_text("no parquet")
    with pytest.raises(Exception):
        read_table_rows(spark, paths.valid, schemas.VALID).count()


def test_null_in_a_required_column_fails_the_write(spark, tmp_path):
    row = spark.createDataFrame([(None, 1)], "a int, b int")
    with pytest.raises(Exception, match="non-nullable column a"):
        enforce_not_null(row, ["a"]).write.parquet(str(tmp_path / "t"))


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_percentiles_with_a_value_most_rows_share(spark, reuse):
    values = np.concatenate([np.full(4000, 7.0), np.arange(1000) / 3])
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.createDataFrame([("g", float(v)) for v in values] + [(None, 1.0), (None, None)], "g string, v double")
        got = {r.g: r for r in exact_percentiles(rows, ["g"], "v", {"p50": 0.5, "p95": 0.95, "p999": 0.999}, stats=True).collect()}
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert np.allclose([got["g"].p50, got["g"].p95, got["g"].p999], np.quantile(values, [0.5, 0.95, 0.999]))
    assert got["g"].n == 5000 and np.isclose(got["g"].mean_s, values.mean()) and got[None].p50 == 1.0


def test_watermark_delay_in_several_units(spark):
    at = dt.datetime(2026, 3, 2, 10)
    rows = [(str(k), "w", at + dt.timedelta(hours=13 * k), at + dt.timedelta(days=k)) for k in range(4)]
    staged = spark.createDataFrame(rows, "_event_id string, wiki string, meta_dt timestamp, _bronze_loaded_at timestamp")
    marks = sorted((r.batch_loaded_at, r.watermark) for r in watermark_lag(staged, "1 day 2 hours").collect())
    assert marks[1][1] == rows[0][2] - dt.timedelta(days=1, hours=2)


def test_long_chain_is_one_component(spark):
    chain = spark.range(600).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).unionByName(
        spark.createDataFrame([(1000, 1001), (1001, 1000), (5000, 5000), (None, 3)], "a long, b long"))
    found = {r.node: r.component for r in linked_components(chain).collect()}
    assert found == {**dict.fromkeys(range(601), 0), 1000: 1000, 1001: 1000}
