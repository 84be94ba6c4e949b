"""Archives, vector search, mixing and the whole pipeline on small made-up tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from claimscope.llm.mixing import mix_sources, mixed_documents
from claimscope.llm.top_k_search import SortedLists, top_k
from claimscope.llm.web_archive import assemble_captures, capture_id, read_records, write_captures


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 60
    pages = [(1, "http://a.example/x y", long), (2, None, long), (3, "b", None), (4, "c", "short\n"), (5, "c", "short\n")]
    path = str(tmp_path / "archive")
    write_captures(spark.createDataFrame([(*p, "") for p in pages], "page_id long, url string, html string, digest string"), path)
    rows = assemble_captures(read_records(spark, path)).withColumn("page", capture_id(F.col("capture"))).collect()
    got = {r["page"]: r for r in rows}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert got[1]["response"]["record_type"] == "revisit" and got[1]["response"]["payload"] == b""
    assert got[1]["response"]["headers"]["warc-refers-to"] == "<urn:capture:2:response>"
    for page, _, html in pages[1:]:
        assert bytes(got[page]["response"]["payload"]) == (html or "").encode()
        assert got[page]["response"]["record_type"] == "response"
    assert all(r["request"]["http"].startswith("GET /") and r["metadata"] for r in rows)


def test_every_page_is_read_back_whatever_its_id(spark, tmp_path):
    long = "<p>same page</p>" * 80
    pages = [(None, long), (None, long), (9, long), (9, long), (9, "short"), (9, "short"), (None, None), (3, long), (4, long)]
    write_captures(spark.createDataFrame([(i, "u", h) for i, h in pages], "page_id long, url string, html string"), str(tmp_path / "a"))
    rows = assemble_captures(read_records(spark, str(tmp_path / "a")))
    refers = F.element_at("response.headers", F.lit("warc-refers-to"))
    got = rows.select(capture_id(F.col("capture")), "response.record_type", capture_id(refers), F.octet_length("response.payload")).collect()
    want = [(i, "response", None, len(html or "")) for i, html in pages if i != 3] + [(3, "revisit", 4, 0)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    write_captures(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert assemble_captures(read_records(spark, str(tmp_path / "none"))).count() == 0


def test_records_are_joined_over_links_of_any_direction(spark, tmp_path):
    def record(name: str, kind: str, *concurrent: str) -> str:
        lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {name}", *[f"WARC-Concurrent-To: {c}" for c in concurrent]]
        return "\r\n".join([*lines, "Content-Length: 1", "", "x", "", ""])

    records = [
        record("m1", "metadata", "q1"), record("q1", "request", "p1"), record("p1", "response"),  # a chain
        record("p2", "response", "m2", "q2"), record("m2", "metadata"), record("q2", "request"),  # the response names the others
        record("q3", "request", "p3"), record("p3", "response", "q3"), record("m3", "metadata", "p3"),  # both ways
        record("p4", "revisit"), record("q5", "request", "missing"), record("m5", "metadata", "missing"),
    ]
    (tmp_path / "a.warc").write_bytes("".join(records).encode())
    rows = assemble_captures(read_records(spark, str(tmp_path))).collect()
    got = {tuple(r[role] and r[role]["record_id"] for role in ("response", "request", "metadata")) for r in rows}
    assert len(rows) == 5
    assert got == {("p1", "q1", "m1"), ("p2", "q2", "m2"), ("p3", "q3", "m3"), ("p4", None, None), (None, "q5", "m5")}


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, v.tolist()) for i, v in enumerate(np.round(rng.normal(size=(400, 6)), 1))]
    vectors += [(1000 + i, vectors[i][1]) for i in range(20)]  # ties
    odd = [(2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2002, [float("nan")] * 6), (2003, [0.0] * 6), (2004, [1.0]), (None, [9.0] * 6), (2005, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_k(table, table.filter("vec_id % 50 = 0 or vec_id > 2002"), 5).collect()}
    known = vectors + [odd[3]]
    ids, matrix = np.array([i for i, _ in known]), np.floor(np.array([v for _, v in known]) * 256).astype(int)
    want = {}
    for q in np.flatnonzero((ids % 50 == 0) | (ids > 2002)):
        score = matrix @ matrix[q]
        best = [i for i in np.lexsort((ids, -score)) if i != q][:5]
        want |= {(ids[q], n): (ids[i], score[i]) for n, i in enumerate(best, 1)}
    assert got == want


def test_blocks_of_vectors_that_lists_tell_apart():
    rng = np.random.default_rng(3)
    ids, matrix = np.arange(900), rng.integers(-9, 9, size=(900, 4))
    matrix[:40] *= 100  # few long vectors, which the lists show first
    lists, queries = SortedLists(ids, matrix), matrix[:60]
    for scale in (1, 2**30):  # beyond exact floating-point sums as well
        bars = np.full(60, -np.inf)
        for query, (found, scores) in enumerate(lists.best(ids[:60], queries * scale, 5, bars)):
            want = matrix @ queries[query]
            order = [i for i in np.lexsort((ids, -want)) if i != query][:5]
            assert found.tolist() == order and scores.tolist() == (want[order] * scale).tolist()
        # Once seen, the k-th best scores keep out all that is worse.
        assert all(len(found) <= 5 and (scores >= bar).all() for (found, scores), bar in zip(lists.best(ids[:60], queries * scale, 5, bars), bars.copy()))
    assert np.count_nonzero(lists.in_question(queries[0], ids != 0, 5, -np.inf)) < 100


def test_top_k_of_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert top_k(none, none, 5).count() == 0


def test_targets_and_taken_words(spark):
    rows = [(i, "w " * (1 + i % 7), f"s{i % 4}" if i % 5 else None) for i in range(3000)] + [(9000, None, "tiny"), (9001, "one two", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(docs)
    joined = mix.join(docs.select("doc_id", "source"), "doc_id").groupBy("source")
    sums = joined.agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    by_source = {r["source"]: r for r in sums}
    assert by_source["tiny"]["target"] == 6 and by_source["tiny"]["taken"] == 6
    total = sum(r["size"] for r in sums)
    assert abs(sum(r["target"] for r in sums) - total) < 1e-6 * total
    assert all(abs(r["taken"] - r["target"]) <= 7 for r in sums)
    # In turn by name: s0 5, s1 2, s2 1, s3 5, tiny 2 and no source 1.
    assert abs(by_source["s1"]["target"] - 2 * by_source["s2"]["target"]) < 1e-6
    assert abs(by_source[None]["target"] - by_source["s2"]["target"]) < 1e-6
    assert mixed_documents(docs).count() == mix.agg(F.sum("repeats")).first()[0]


def test_deduplication_with_missing_and_repeated_ids(spark, tmp_path):
    words = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcde"]
    rows = [(1, words[0]), (1, words[0]), (2, words[1]), (None, words[1]), (2, words[2]), (3, words[2])]
    rows += [(None, words[3]), (None, words[3]), (4, words[4]), (None, words[4] + " more"), (5, words[4] + " more")]
    want = {(1, words[0]), (2, words[1]), (2, words[2]), (None, words[3]), (4, words[4])}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    distinct = corpus_pipeline.distinct_texts(spark, docs, str(tmp_path))
    got = sorted(map(tuple, distinct.collect()), key=str)
    assert got == sorted(want | {(5, words[4] + " more")}, key=str)
    got = sorted(map(tuple, corpus_pipeline.distinct_contents(spark, docs, str(tmp_path)).collect()), key=str)
    assert got == sorted(want, key=str)


def test_pipeline_keeps_one_of_each_text(spark, tmp_path):
    sentence = "the cat and the dog were sleeping under that old tree when rain began to fall on number"
    rows = [(i, f"{sentence} {i} " * (1 + i % 3) + f"and {i} again {i * i}", "en", "web", 1) for i in range(30)]
    rows += [(100 + i, rows[i][1], "en", None, 1) for i in range(10)]
    rows += [(200, None, "en", "web", 0), (201, "", None, "web", 0), (202, "123", "en", "web", 3)]
    short = {300: "Re.", 301: "A", 302: "é"}
    rows += [(i, text, None, "web", len(text)) for i, text in short.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    own = {name: F.lit(7.5) for name in ("score", "lang_pred", "coverage", "_row", "_copy", "_key", "_doc", "_found")}
    docs = docs.withColumns(own)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
        assert kept.filter(" or ".join(f"{c} <> 7.5" for c in own)).count() == 0
        if name == "near deduplication":
            ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
            assert set(short) < ids <= set(short) | set(range(30))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
