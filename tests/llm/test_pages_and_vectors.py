"""URL lists, archives and vector search against brute force on small rows made up for these tests."""

import datetime as dt
import hashlib
import io

import numpy as np

from basketry.llm import archives, neighbours, url_lists


def test_lists_hold_at_fetch_time(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    changes = spark.createDataFrame(
        [("bad.example", "block", day(5), True), ("bad.example", "block", day(9), False), ("WWW.bad.example/ok/", "allow", day(7), True),
         ("other.example/x", "block", day(1), True), (None, "block", day(1), True)],
        "entry string, action string, at timestamp, listed boolean",
    )
    cases = [
        ("https://a.bad.example/ok/1", 4, False), ("https://a.bad.example/", 5, True), ("https://bad.example/ok/1?q", 6, True),
        ("https://u:p@bad.example:80/ok/1", 7, False), ("http://bad.example/no", 8, True), ("http://bad.example/no", 9, False),
        ("http://other.example/x/y", 9, True), ("http://other.example/xy", 9, False), ("http://notbad.example/", 6, False),
        ("no url", 6, False), ("", 6, False), (None, 6, False), ("http://bad.example/no", 8, True),
    ]
    captures = spark.createDataFrame([(u, day(d), want, "mine") for u, d, want in cases], "url string, fetched_at timestamp, want boolean, entry string")
    got = url_lists.filter_captures(captures, changes).collect()
    assert len(got) == len(cases) and all(r.blocked == r.want for r in got)
    assert not any(r.blocked for r in url_lists.filter_captures(captures, changes.limit(0)).collect())
    assert url_lists.filter_captures(captures.limit(0), changes).count() == 0


def test_archives_round_trip(spark, tmp_path):
    same = "<p>é</p>" * 50
    rows = [(4, "http://a/\r\nb", same), (2, None, same), (9, "http://c", same), (1, "u", "short"), (3, "u", "short"), (5, "u", None), (6, "u", "x" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    paths = archives.archive_pages(pages, str(tmp_path), "2024-01-01T00:00:00Z")
    got = {int(r.record_id[9:]): r for r in archives.read_archives(paths).collect()}
    assert len(got) == len(rows) and not any(r.problem for r in got.values())
    for i, _, html in rows:
        raw = (html or "").encode()
        again = html == same and i != 2
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (got[i].type, got[i].refers_to) == (("revisit", "urn:page:2") if again else ("response", None))
        assert bytes(got[i].payload) == (b"" if again else raw)
    assert archives.read_archives(archives.archive_pages(pages.limit(0), str(tmp_path), "2024-01-01T00:00:00Z")).count() == 0


def test_damaged_records_are_told():
    sound = archives.record("response", "urn:page:1", "u", b"payload", hashlib.sha256(b"payload").hexdigest(), "2024-01-01T00:00:00Z")
    assert archives.parse(sound)["problem"] is None
    assert archives.parse(sound[:-5])["problem"] == "wrong content-length"
    assert archives.parse(sound.replace(b"payload\r", b"pAyload\r"))["problem"] == "wrong payload digest"
    assert archives.parse(sound.replace(b"WARC-Date", b"X-Date"))["problem"] == "no warc-date"
    assert list(archives.frames(io.BytesIO(b""))) == []


def test_vectors_found_are_the_nearest(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 8)) * rng.uniform(0.5, 2, (3000, 1))
    x[:400] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(3000, None), (3020, [0.0] * 8), (3040, [float("nan")] * 8), (3060, [None] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    hits = 0
    for q in range(0, 3000, 20):
        score = x @ x[q]
        score[q] = -np.inf
        found = [got[q][k] for k in range(1, 21)]
        assert found == sorted(found, key=lambda f: (-f[1], f[0])) and all(abs(score[i] - s) < 1e-9 for i, s in found)
        hits += sum(s >= np.sort(score)[-20] - 1e-9 for _, s in found)
    assert set(got) == set(range(0, 3000, 20)) and hits >= 0.9 * 150 * 20
    few = neighbours.nearest_vectors(vectors.where("vec_id < 5"), vectors.where("vec_id = 0"))
    assert [r.vec_id for r in few.orderBy("rank").collect()] == [1, 2, 3, 4]
    assert neighbours.nearest_vectors(vectors.limit(0), vectors).count() == 0


def test_queries_of_a_leaf_are_compared_in_blocks(spark):
    vectors = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(600)], "vec_id long, embedding array<double>")
    got = neighbours.nearest_vectors(vectors, vectors, nearest=3, block=100)
    assert got.count() == 1800 and got.where("query_id > 2 and vec_id != rank - 1").count() == 0
    rows = spark.range(600).selectExpr("0 as leaf", "id as ticket")
    for side in neighbours.deal(rows, rows, np.array([600]), np.array([600]), 100):
        sizes = [r["count"] for r in side.groupBy("leaf", "block", "part").count().collect()]
        assert len(sizes) == 36 and sum(sizes) == 3600 and max(sizes) < 150
