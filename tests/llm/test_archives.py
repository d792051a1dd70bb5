"""Round trips of made-up pages through WARC archives, whole and damaged."""

from hashlib import sha256

import pytest

from tenantlab.llm import archives


def test_round_trip(spark, tmp_path):
    long = "é<p>" * 30_000
    pages = [(5, "u5", long), (3, "u3", long), (9, "a b\r\nc", "x" * 99), (10, None, "x" * 99), (11, "u", None)]
    pages += [(12, "u12", "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 700), (None, "n", "y" * 200), (3, "u3", long)]
    # The version's name at the end of a page, of an address and around the ends of chunks and segments.
    pages += [(20, "u/WARC/1.1", "The archive format is WARC/1.1"), (21, "u", "WARC/1.1"), (22, "u", "WARC/1.1\r\n" * 9000)]
    pages += [(30 + i, "u", "z" * (8192 - i) + "WARC/1.1" + "z" * 7900 + "\r\n\r\nWARC/1.1\r\n" * 30) for i in range(12)]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, digest string")
    table.write.parquet(f"{tmp_path}/pages.parquet")
    got = [r.asDict() for r in archives.archive_pages_job(spark, str(tmp_path)).collect()]
    assert all(r["complete"] for r in got)
    payloads = [(i, (html or "").encode()) for i, _, html in pages]
    assert sorted((str(r["page_id"]), r["payload_bytes"], r["payload_digest"]) for r in got) == sorted(
        (str(i), len(p), sha256(p).hexdigest()) for i, p in payloads
    )
    kinds = sorted((str(r["page_id"]), r["record_type"], r["refers_to"]) for r in got if r["payload_bytes"] > 100 and (r["page_id"] or 0) < 20)
    assert kinds[:2] == [("12", "response", None), ("3", "response", None)]
    assert kinds[2:] == [("3", "revisit", 3), ("5", "revisit", 3), ("None", "response", None)]


@pytest.mark.parametrize("damage", ["missing", "short", "digest"])
def test_damaged_records_are_reported(spark, tmp_path, damage):
    records = list(archives.page_records("urn:page:1:0", "u", b"abc" * 20_000, None))
    assert len(records) > 3
    if damage == "missing":
        del records[1]
    elif damage == "short":
        records[1] = records[1][:-5]
    else:
        records[0] = records[0].replace(b"abcabc", b"abcabd", 1)
    records += archives.page_records("urn:page:2:1", "u", b"fine", None)
    (tmp_path / "a.warc").write_bytes(b"".join(r + b"\r\n\r\n" for r in reversed(records)))
    got = {r.record_id: (r.complete, r.payload) for r in archives.read_archives(spark, str(tmp_path)).collect()}
    if damage == "short":  # the block is filled up from the record's end, so the digest tells
        assert not got["<urn:page:1:0>"][0]
    assert got == {"<urn:page:1:0>": (False, None), "<urn:page:2:1>": (True, b"fine")}


def test_no_pages(spark, tmp_path):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    archives.write_archives(empty, f"{tmp_path}/none")
    assert archives.read_archives(spark, f"{tmp_path}/none").count() == 0
