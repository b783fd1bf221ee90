"""The jobs over a folder of tables; all texts are made up."""

import tempfile
import zlib

from shelfwise.llm import jobs


def test_whole_documents_are_written_in_shards(spark, docs):
    folder = tempfile.mkdtemp(prefix="shelfwise-shards-")
    rows = [(i, f"text {i}") for i in range(100)] + [(100, None), (101, ""), (102, "äöü")]
    docs(rows).drop("id", "doc", "line", "block").write.parquet(f"{folder}/documents.parquet")
    placed = jobs.document_shards(spark, folder)
    got = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in placed.collect()}
    assert got == {i: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows}
    written = spark.read.parquet(*{file.split("/shard=")[0] for file in placed.inputFiles()})
    assert {(r["doc_id"], r["text"]) for r in written.collect()} == set(rows)
    assert written.select("shard").distinct().count() == jobs.SHARDS
