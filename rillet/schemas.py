"""Declared schemas of the stored tables.

Column names, order, types and nullability here define the stored tables;
writers enforce them and the dry run reports them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS, D = T.TimestampType(), T.DateType()

META = T.StructType(
    [
        T.StructField("uri", S),
        T.StructField("request_id", S),
        T.StructField("id", S),
        T.StructField("dt", S),
        T.StructField("domain", S),
        T.StructField("stream", S),
        T.StructField("topic", S),
        T.StructField("partition", L),
        T.StructField("offset", L),
    ]
)
LENGTH = T.StructType([T.StructField("old", L), T.StructField("new", L)])


def _fields(spec: str, nullable_except: tuple[str, ...] = ()) -> list[T.StructField]:
    types = {"string": S, "bigint": L, "int": I, "boolean": B, "timestamp": TS, "date": D,
             "meta": META, "length": LENGTH, "array<string>": T.ArrayType(S, True)}
    out = []
    for part in spec.split(","):
        name, typ = part.split()
        out.append(T.StructField(name, types[typ], name not in nullable_except))
    return out


# Columns the producer writes into each landing file (schema 1.x).
LANDING_SPEC = (
    "id bigint, type string, title string, user string, bot boolean, wiki string, "
    "timestamp bigint, server_url string, meta meta, length length, _event_id string, "
    "_ingested_at string, _producer_instance string, _extra_fields string, _schema_version string"
)
LANDING = T.StructType(_fields(LANDING_SPEC))
PARTITION = T.StructType(_fields("dt date, hour int"))
LANDING_WITH_PARTITION = T.StructType(LANDING.fields + PARTITION.fields)

# Landing files from producers on schema 2.0: id is text, bot is gone,
# comment and tags are new.
LANDING_V2 = T.StructType(
    [f if f.name != "id" else T.StructField("id", S) for f in LANDING.fields if f.name != "bot"]
    + [T.StructField("comment", S), T.StructField("tags", T.ArrayType(S, True))]
)

BRONZE = T.StructType(
    _fields(LANDING_SPEC + ", dt date, hour int, _rescued_data string, _bronze_loaded_at timestamp",
            ("_bronze_loaded_at",))
)

DIMENSION_FILE = T.StructType(
    _fields("wiki_code string, language_name string, project_type string, is_closed boolean, "
            "_snapshot_fetched_at string")
)
DIMENSION = T.StructType(
    _fields("wiki_code string, language_name string, project_type string, is_closed boolean, "
            "_snapshot_fetched_at timestamp, _bronze_loaded_at timestamp",
            ("wiki_code", "_bronze_loaded_at"))
)

SILVER_SPEC = (
    "id bigint, type string, title string, user string, bot boolean, wiki string, "
    "timestamp timestamp, server_url string, _event_id string, _ingested_at timestamp, "
    "_producer_instance string, _extra_fields string, _schema_version string, "
    "meta_uri string, meta_request_id string, meta_id string, meta_dt timestamp, "
    "meta_domain string, meta_stream string, meta_topic string, meta_partition bigint, "
    "meta_offset bigint, length_old bigint, length_new bigint, "
    "_ingestion_latency_seconds bigint, _is_late_arrival boolean, _silver_loaded_at timestamp, "
    "dt date, hour int"
)
VALID = T.StructType(_fields(SILVER_SPEC, ("meta_dt", "_is_late_arrival", "_silver_loaded_at")))
REJECTED = T.StructType(
    _fields(SILVER_SPEC + ", _dq_failure_reasons array<string>",
            ("_is_late_arrival", "_silver_loaded_at", "_dq_failure_reasons"))
)
CONFORMED = T.StructType(_fields(SILVER_SPEC + ", _bronze_loaded_at timestamp"))
STAGED = T.StructType(CONFORMED.fields + [T.StructField("_dq_failure_reasons", T.ArrayType(S, True))])

# Data columns of one event in the upstream change log.
CHANGE_DATA_COLUMNS = ["id", "type", "title", "user", "bot", "wiki", "timestamp", "meta_dt",
                       "length_old", "length_new", "dt"]
CHANGE_LOG = T.StructType(
    _fields("_version bigint, _change_type string, _commit_timestamp timestamp, _event_id string, "
            "id bigint, type string, title string, user string, bot boolean, wiki string, "
            "timestamp timestamp, meta_dt timestamp, length_old bigint, length_new bigint, dt date")
)

# Output tables by name, as the dry run reports them.
TABLES = {"bronze": BRONZE, "dimension": DIMENSION, "valid": VALID, "rejected": REJECTED}


def non_nullable(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if not f.nullable]
