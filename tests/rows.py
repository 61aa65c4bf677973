"""Builders for small bronze rows used by the tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from rillet import schemas

AS_OF = dt.datetime(2024, 1, 31, 0, 0, 0, tzinfo=dt.timezone.utc)
A = int(AS_OF.timestamp())


def iso(seconds: float) -> str:
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def bronze_row(**changes) -> dict:
    """A complete, valid `edit` whose clocks all equal AS_OF, with `changes` applied.

    Keys of the form meta_<field> and length_<field> set struct fields;
    meta=None or length=None drops the struct.
    """
    row = {
        "id": 1, "type": "edit", "title": "Page_1", "user": "Editor", "bot": False, "wiki": "w1",
        "timestamp": A, "server_url": "https://w1.example",
        "meta": {"uri": "u", "request_id": "r", "id": "m", "dt": iso(A), "domain": "d",
                 "stream": "s", "topic": "t", "partition": 0, "offset": 1},
        "length": {"old": 10, "new": 20},
        "_event_id": "e1", "_ingested_at": iso(A), "_producer_instance": "p0",
        "_extra_fields": "{}", "_schema_version": "1.3",
        "dt": AS_OF.date(), "hour": AS_OF.hour, "_rescued_data": None,
        "_bronze_loaded_at": AS_OF,
    }
    for k, v in changes.items():
        if k.startswith("meta_") and k != "meta":
            row["meta"] = dict(row["meta"], **{k[5:]: v})
        elif k.startswith("length_"):
            row["length"] = dict(row["length"], **{k[7:]: v})
        else:
            row[k] = v
    return row


def bronze_df(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[c] for c in schemas.BRONZE.names) for r in rows],
                                 schemas.BRONZE)
