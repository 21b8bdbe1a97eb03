"""Page and vector operators against brute-force versions.  All pages are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm import url_rules, vectors, warc
from ledgerlake.llm.fm_index import FMIndex
from ledgerlake.session import new_workspace


def test_archive_round_trip(spark):
    long_ = "<p>é</p>" * 30
    rows = [(5, "http://a/\r\nX: y", long_), (2, "http://b/", long_), (9, None, long_), (3, "u", "short"), (4, "u", "short"),
            (6, "u", None), (7, "", "")]
    folder = new_workspace(spark, "warc-test")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r.id: r for r in warc.read_archive(spark, folder).collect()}
    assert len(got) == len(rows)
    for i, _, html in rows:
        payload = (html or "").encode()
        assert bytes(got[i].payload) == payload and got[i].payload_digest == hashlib.sha256(payload).hexdigest()
    assert {i: (r.record_type, r.refers_to) for i, r in got.items() if r.record_type == "revisit"} == {
        5: ("revisit", 2), 9: ("revisit", 2)}
    assert spark.read.parquet(f"{folder}/payloads").count() == 3


def test_records_read_like_a_warc_file(spark):
    page = "<p>é</p>" * 30
    pages = spark.createDataFrame([(1, "http://a/", page, "2024-05-31T12:00:00Z"), (2, "http://b/", page, None), (3, None, None, None)],
                                  "page_id long, url string, html string, fetched string")
    folder = new_workspace(spark, "warc-test")
    warc.write_archive(pages, folder, date=F.col("fetched"))
    records = warc.read_archive(spark, folder).orderBy("id").select(
        warc.warc_record(F.col("header"), F.col("record_type"), F.col("payload")).alias("record"))
    file, found = b"".join(bytes(r.record) for r in records.collect()), []
    while file:
        head, _, file = file.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        assert version == "WARC/1.1" and {"WARC-Record-ID", "WARC-Date", "WARC-Type"} <= set(fields)
        assert file[size:size + 4] == b"\r\n\r\n"
        found.append((fields["WARC-Type"], fields["WARC-Date"], file[:size].decode()))
        file = file[size + 4:]
    assert found == [("response", "2024-05-31T12:00:00Z", page), ("revisit", warc.UNKNOWN_DATE, ""),
                     ("response", warc.UNKNOWN_DATE, "")]
    warc.write_archive(pages.limit(0), new := new_workspace(spark, "warc-test"))
    assert warc.read_archive(spark, new).count() == 0


def test_longest_rule_decides(spark):
    rules = [("org", "/", True), ("x.org", "/a", False), ("x.org", "/ab/", True)]
    urls = ["http://WWW.x.org/ab/c?d", "http://x.org/abc", "x.org/a", None, "http://yx.org/a#b", "http://x.org", "a://b://x.org/a", ""]
    got = url_rules.judge_urls(spark.createDataFrame([(u, "odd") for u in urls], "url string, own string"), rules).collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [
        ("www.x.org", "/ab/c", "x.org/ab/", "allow"), ("x.org", "/abc", "x.org/a", "block"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("yx.org", "/a", "org/", "allow"), ("x.org", "", None, "allow"),
        ("b:", "//x.org/a", None, "allow"), ("", "", None, "allow")]


def test_near_vectors_equal_brute_force(spark):
    r = np.random.default_rng(2)
    centres = r.normal(size=(40, 32))
    x = [(centres[i % 40] + r.normal(size=32) * 0.1).tolist() for i in range(200)]
    x += [x[0], x[0], [0.0] * 32, None, [], [float("nan")] * 32, [None] * 32, [1.0]]
    table = spark.createDataFrame(list(enumerate(x)), "vec_id long, embedding array<double>")
    got = {a.id: a for a in vectors.near_vectors(table).collect()}
    unit = np.array(x[:202]) / np.linalg.norm(x[:202], axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert sum(got[i].n_links for i in range(202)) >= 0.9 * (near.sum() - 202)
    assert all(got[i].n_links <= near[i].sum() - 1 for i in range(202))
    assert got[200].component_id == 0 and got[201].n_links == got[0].n_links
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(202, 208)) and len(got) == 208
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_no_link_is_missed_near_the_least_cosine(spark):
    r = np.random.default_rng(8)
    x = r.normal(size=(600, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = r.normal(size=(600, 64))
    aside -= (aside * x).sum(axis=1, keepdims=True) * x
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    cosine = r.uniform(0.901, 0.95, size=(600, 1))
    x = np.concatenate([x, cosine * x + np.sqrt(1 - cosine ** 2) * aside])
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    got = {a.id: a for a in vectors.near_vectors(table).collect()}
    assert [got[i].n_links for i in range(1200)] == ((x @ x.T >= 0.9).sum(axis=1) - 1).tolist()
    assert all(got[i + 600].component_id == got[i].component_id for i in range(600))
    few = spark.createDataFrame([(i, [1.0, 0.01 * i]) for i in range(3)], "vec_id long, embedding array<double>")
    assert [a.n_links for a in vectors.near_vectors(few).collect()] == [2, 2, 2]


def test_index_finds_every_occurrence():
    r = np.random.default_rng(1)
    text = r.integers(0, 4, 500)
    phrases = np.array([[0, 0, 1], [0, 2, 3], [1, 2, 1], [3, 3, 9]])
    phrase, position = FMIndex(text).find(phrases)
    want = {(i, p) for i, row in enumerate(phrases) for w in [row[row > 0].tolist()]
            for p in range(len(text) - len(w) + 1) if text[p:p + len(w)].tolist() == w}
    assert set(zip(phrase.tolist(), position.tolist())) == want and len(phrase) == len(want)
