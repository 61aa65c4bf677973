"""Physical plan checks: where shuffles, broadcasts and pushdowns happen."""

from pyspark.sql import functions as F

from rillet.plans import dimension, reports, silver


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_does_not_shuffle(spark, sf0001):
    plan = _plan(silver.staged_events(spark, sf0001))
    assert "Exchange" not in plan


def test_counting_verdicts_skips_normalization(spark, sf0001):
    plan = _plan(silver.route_counts_job(spark, sf0001))
    assert "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(reports.offset_gaps_job(spark, sf0001))
    assert "ReadSchema: struct<meta:struct<topic:string,partition:bigint,offset:bigint>>" in plan


def test_dimension_join_broadcasts(spark, sf0001):
    plan = _plan(dimension.enrich_with_dimension_job(spark, sf0001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_date_filter_prunes_written_partitions(spark, sf0001):
    written = silver.silver_rejected_job(spark, sf0001)
    plan = _plan(written.filter(F.col("dt") >= F.lit("2026-03-09").cast("date")))
    assert "PartitionFilters: [isnotnull(dt" in plan


def test_dry_run_reports_declared_schemas_without_writing(spark, sf0001):
    from rillet.plans import maintenance

    rows = maintenance.dry_run_schemas_job(spark, sf0001).collect()
    per_table = {}
    for r in rows:
        per_table.setdefault(r.table_name, []).append(r)
    assert {t: len(v) for t, v in per_table.items()} == {"bronze": 19, "dimension": 6, "valid": 29,
                                                         "rejected": 30}
    not_null = {(r.table_name, r.column_name) for r in rows if not r.nullable}
    assert not_null == {("bronze", "_bronze_loaded_at"), ("dimension", "wiki_code"),
                        ("dimension", "_bronze_loaded_at"), ("valid", "meta_dt"),
                        ("valid", "_is_late_arrival"), ("valid", "_silver_loaded_at"),
                        ("rejected", "_is_late_arrival"), ("rejected", "_silver_loaded_at"),
                        ("rejected", "_dq_failure_reasons")}
    assert [r.position for r in per_table["valid"]] == list(range(1, 30))


def test_kept_rows_for_a_report_read_only_needed_fields(spark, sf0001):
    from pyspark.sql import functions as F

    from rillet.operators.quality import route_valid

    staged = route_valid(silver.staged_events(spark, sf0001))
    ing, off = F.col("_ingested_at"), F.col("meta_offset")
    narrow = staged.select("_event_id", F.struct(ing, off).alias("k"), "wiki", "dt")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(narrow)
    assert "meta:struct<dt:string,offset:bigint>" in plan
    assert "ArrowEvalPython" not in plan and "_extra_fields" not in plan
