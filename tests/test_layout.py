"""File rewrites keep exactly the same rows; sizes and key ranges follow the rules."""

import glob
import os
import tempfile

import pyarrow.parquet as pq

from rillet.operators import layout
from rillet.sources.tables import table_path


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_compaction_sizes_and_rows(spark, sf001):
    source = table_path(sf001, "change_events")
    target = tempfile.mkdtemp(prefix="rillet-compact-") + "/out"
    size = os.path.getsize(source)
    out = layout.compact_files(spark, source, target, target_bytes=size // 4)
    assert _rows(out) == _rows(spark.read.parquet(source))
    sizes = [os.path.getsize(p) for p in glob.glob(f"{target}/*.parquet")]
    assert max(sizes) <= 2 * (size // 4)
    assert sum(1 for s in sizes if s < (size // 4) / 2) <= 1


def test_clustering_sorts_and_splits_ranges(spark, sf001):
    source = table_path(sf001, "change_events")
    target = tempfile.mkdtemp(prefix="rillet-cluster-") + "/out"
    size = os.path.getsize(source)
    out = layout.cluster_files(spark, source, target, ["wiki", "dt"], target_bytes=size // 4)
    assert _rows(out) == _rows(spark.read.parquet(source))
    ranges = []
    for path in sorted(glob.glob(f"{target}/*.parquet")):
        t = pq.read_table(path, columns=["wiki", "dt"]).to_pylist()
        keys = [((r["wiki"] is not None, r["wiki"] or ""), (r["dt"] is not None, r["dt"] or 0))
                for r in t]
        assert keys == sorted(keys)
        if keys:
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo


def test_rewrite_refuses_source_folder(spark, sf001):
    import pytest

    with pytest.raises(ValueError):
        layout.compact_files(spark, sf001, sf001 + "/inside")
