"""Collocations and token alignment against brute force, and URL verdicts, on small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimscope.llm.alignment import Aligner, align_tokens
from claimscope.llm.collocations import collocations
from claimscope.llm.token_ids import tokenizer_path
from claimscope.llm.url_filter import UrlRule, fit_url_model, judge_urls, seed_urls

PATHS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
ALIGNER = Aligner(*PATHS)


def _collocations_by_hand(rows, top, longest, least):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            totals[lang] += len(words)
            counts.update((lang, *words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + longest, len(words)) + 1))
    frequent = {p: a for p, a in counts.items() if a >= least}
    inside = Counter()
    for (lang, *words), a in frequent.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words):
                    inside[(lang, *words[i:j])] = max(inside[(lang, *words[i:j])], a)
    found = {}
    for (lang, *words), a in frequent.items():
        if len(words) > 1 and inside[(lang, *words)] < a:
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
                cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return [
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, own in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:top], 1)
    ]


def test_collocations_equal_brute_force(spark):
    draw = random.Random(5)
    words = ["New", "new", "york", "city", "a", "b", "c\u00a0d", "é", "Ö", "the"]
    joins = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", "\x0b", "\x1c"]
    rows = [(draw.choice(["en", "en", "de", None]), "".join(draw.choice(words) + draw.choice(joins) for _ in range(draw.randint(0, 60)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), (None, "..."), ("", "one two " * 30), ("fr", "rare words only")] + [("en", "this very line is often repeated in texts")] * 12
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(7)
    for top, longest, least in ((10_000, 5, 6), (7, 3, 20)):
        got = [tuple(r) for r in collocations(docs, top, longest, least).collect()]
        assert sorted(got) == sorted(_collocations_by_hand(rows, top, longest, least))
        assert {"en", "de", "und", ""} <= {r[0] for r in got} | {""}
    assert collocations(docs.limit(0)).count() == 0


def _aligned_by_hand(text):
    """Token counts, digest and id pairs of one text, from its whole encoding."""
    data = (" " + text).encode() if text else b""
    a = ALIGNER.a.encode(" " + text, add_special_tokens=False).ids if text else []
    b = ALIGNER.b.encode(text) if text else []
    parts = [[ALIGNER.bytes_a[i] for i in a], [ALIGNER.bytes_b[i] for i in b]]
    if not text or any(b"".join(p) != data for p in parts):
        return 0, 0, "", []
    ends = [{sum(map(len, p[:n])): n for n in range(1, len(p) + 1)} for p in parts]
    groups, pairs, i, j = [], [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        m, n = ends[0][end], ends[1][end]
        groups.append(",".join(map(str, a[i:m])) + "|" + ",".join(map(str, b[j:n])))
        pairs.append((a[m - 1], b[n - 1]))
        i, j = m, n
    return len(a), len(b), hashlib.sha256(";".join(groups).encode()).hexdigest(), pairs


ODD = [" ", "\n", "\t", "a", "the", "é", "🙂", "▁", "'s", "1", "\u00a0", "\x1c", "\u3000", "<|endoftext|>", "<s>", "\u0301", ".", "ﬁ", "\x00", "<0x0A>"]


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(max_size=20), st.lists(st.sampled_from(ODD), max_size=9).map("".join)))
def test_stretches_aligned_apart_equal_whole_texts(text):
    n_a, n_b, n_groups, n_links, digest, _, counts = next(ALIGNER.align_texts([text]))
    want = _aligned_by_hand(text)
    assert (n_a, n_b, digest) == want[:3] and n_groups == n_links == counts.sum() == len(want[3])


def test_alignment_needs_ids_only(monkeypatch):
    """The places of tokens follow from the ids; asking the model for them as well costs more than the ids."""
    text = "idsonly naïve\n  stretches"
    want, model = _aligned_by_hand(text), ALIGNER.b

    class IdsOnly:
        def encode(self, texts, out_type, num_threads):
            return model.encode(texts, out_type=int, num_threads=num_threads)

    monkeypatch.setattr(ALIGNER, "b", IdsOnly())
    n_a, n_b, _, n_links, digest, *_ = next(ALIGNER.align_texts([text]))
    assert (n_a, n_b, digest, n_links) == (*want[:3], len(want[3]))


def test_alignment_counts_over_all_texts(spark):
    texts = [None, "", "The cat sat.\nThe  cat", "naïve café 🙂🙂", "U+2581 ▁ is changed", "word " * 3000, "The cat sat.\nThe  cat", "unbelievable tokenization"]
    docs = spark.createDataFrame([(i % 7, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pair string")
    hand = [_aligned_by_hand(t) for t in texts]
    links = Counter(p for h in hand for p in h[3])
    most = {b: max(n for (_, other), n in links.items() if other == b) for _, b in links}
    want = [
        (i % 7, n_a, n_b, len(pairs), len(pairs), sum(links[p] == most[p[1]] for p in pairs), sum(links[p] for p in pairs), digest)
        for i, (n_a, n_b, digest, pairs) in enumerate(hand)
    ]
    aligned, vocabulary = align_tokens(docs, *PATHS)
    assert sorted(map(tuple, aligned.collect())) == sorted(want)
    assert {(r["id_a"], r["id_b"]): r["links"] for r in vocabulary.collect()} == links
    assert align_tokens(docs.limit(0), *PATHS)[0].count() == 0


@pytest.fixture(scope="module")
def url_model(spark):
    return fit_url_model(seed_urls(spark))


def test_rules_come_before_the_model(spark, url_model):
    rules = [UrlRule("allow", "com"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/")]
    cases = {
        "http://WWW.Example.com/en/1?x=/de/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://blog.example.com/en/": ("blog.example.com", "/en/", "example.com/en/", "block"),
        "https://example.com/EN/#a": ("example.com", "/EN/", "com/", "allow"),
        "ftp://notexample.com/en/a://b": ("notexample.com", "/en/a://b", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://casino.example.org/bonus\nslots": ("casino.example.org", "/bonus\nslots", None, "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i % 5, url, "mine") for i, url in enumerate([*cases, *cases])]
    urls = spark.createDataFrame(rows, "page_id long, url string, _grams string")
    judged = judge_urls(urls, url_model, rules)
    assert judged.columns == ["page_id", "url", "_grams", "host", "path", "rule", "verdict", "block_score"]
    got = judged.collect()
    assert len(got) == len(rows)
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got} == cases
    assert judge_urls(urls.limit(0), url_model).count() == 0
    assert judge_urls(urls, url_model).filter("rule is null").count() == len(rows)


def test_model_tells_urls_it_has_not_seen(spark, url_model):
    # Hosts made up for the test.
    blocked = ["casino-win.example.net/en/1", "www.cheap-pills.example.org/a", "adult-x.example.org/4", "free-bets.example.net/b/5.html", "spam-farm.example.org/"]
    allowed = ["www.river-walks.example.net/en/1", "physics.example.org/4", "blog.tea-house.example.org/a", "m.sailing.example.net/b/5.html", "choir.example.org/", "x" * 50_000]
    urls = spark.createDataFrame([("http://" + u, want) for want, some in (("block", blocked), ("allow", allowed)) for u in some], "url string, want string")
    assert judge_urls(urls, url_model).filter("verdict <> want").count() == 0
