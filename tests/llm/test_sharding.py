import glob
import tempfile
from collections import Counter

import pyarrow.parquet as pq

from shelfwise.llm.sharding import MAX_COPIES, shuffle_into_shards, write_shards


def _check(placed, rows, shards):
    """All rows are there, shards differ by one row at most, and slots have no gaps."""
    got = placed.collect()
    assert Counter(r["text"] for r in got) == Counter(r[1] for r in rows)
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert set(slots) <= set(range(shards))
    sizes = [len(slots.get(s, [])) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return got


def test_shards_are_equal_whole_and_mixed(docs):
    rows = [(i, f"text {i}") for i in range(3_000)] + [(None, None), (None, ""), (5, "text 5"), (5, "text 5")]
    rows.append((9_999, "long " * 100_000))
    got = _check(shuffle_into_shards(docs(rows), 7, bucket_bytes=20_000), rows, 7)
    assert set(got) == set(shuffle_into_shards(docs(rows), 7, bucket_bytes=20_000).collect())
    assert set(got) != set(shuffle_into_shards(docs(rows), 7, seed=1, bucket_bytes=20_000).collect())
    thirds = Counter((r["doc_id"] or 0) // 1_000 for r in got if r["shard"] == 0)
    assert min(thirds[i] for i in range(3)) > 90  # 143 expected


def test_hot_rows_are_spread_over_buckets(spark):
    rows = spark.range(3 * MAX_COPIES).selectExpr("if(id % 2 = 0, 'same', cast(id as string)) as text")
    placed = shuffle_into_shards(rows, 4, bucket_bytes=100_000)
    _check(placed, [(None, r["text"]) for r in rows.collect()], 4)


def test_few_rows_and_empty_table(docs):
    rows = [(1, "a"), (2, "b")]
    _check(shuffle_into_shards(docs(rows), 5), rows, 5)
    assert shuffle_into_shards(docs(rows).limit(0), 5).count() == 0


def test_written_shards_keep_the_order(docs):
    path = tempfile.mkdtemp() + "/shards"
    placed = shuffle_into_shards(docs([(i, str(i)) for i in range(500)]), 3)
    write_shards(placed, path)
    for shard in range(3):
        files = sorted(glob.glob(f"{path}/shard={shard}/*.parquet"))
        slots = [s for f in files for s in pq.ParquetFile(f).read(["slot"])["slot"].to_pylist()]
        assert slots == list(range(len(slots))) and len(slots) in (166, 167)
