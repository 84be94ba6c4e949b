"""Find passwords, keys and other random strings in texts, with their positions.

Three patterns find what secrets usually look like.  Random strings that no
pattern knows are told from ordinary words and identifiers by two character
Markov models, one fitted on random strings and one on words: a string is
reported when it is far likelier under the first.  In paths and names, words and
random strings are joined by separators; there the stretches between separators
that look most random are reported.  Only DataFrame functions take part;
positions are code points, ends exclusive.
"""

from __future__ import annotations

import json
import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans with one start are listed; "random" is the models' own.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_LEAST_VALUE = 6
# Runs of at least 20 and 24 characters; a run that is too short holds no other match.
_ACCESS = "AKIA[A-Z0-9]{16,}"
_HEX = "[0-9a-f]{24,}"

# What the models judge, and the characters they know; the separators count for neither side.
_LEAST_RANDOM = 16
_CANDIDATE = f"[A-Za-z0-9+/_=-]{{{_LEAST_RANDOM},}}"
# Parts of a candidate, and what joins them; "=" at the end of a part is padding.
_PART = "[A-Za-z0-9+]+(?:=+(?![A-Za-z0-9+=]))?|[/_=-]+"
_ALPHABET = string.ascii_letters + string.digits + "+="

# Documents whose words and digests the models are fitted on.
SAMPLE_DOCUMENTS = 2_000

# Natural logarithm of how much likelier a string must be under the model of random strings.
LEAST_LOG_RATIO = 12.0

# Spans gathered at once.
_BLOCK = 256

_SPANS = "array<struct<start:bigint,kind:int,end:bigint,value:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _scan(items: Column, first: Column, advance: Callable, shown: Callable) -> Column:
    """The spans that ``shown(at, item)`` gives, nulls left out, where ``advance(at, item)`` moves ``at`` on.

    Spans are gathered in blocks: adding each to one long list would copy the list every time.
    """
    none = F.array().cast(_SPANS)

    def step(state: Column, item: Column) -> Column:
        found = _let(shown(state["at"], item), lambda s: F.when(s.isNotNull(), F.concat(state["found"], F.array(s))).otherwise(state["found"]))
        return F.struct(advance(state["at"], item).alias("at"), found.alias("found"))

    def blocks(items: Column) -> Column:
        def block(state: Column, begin: Column) -> Column:
            start = F.struct(state["at"].alias("at"), none.alias("found"))
            own = F.aggregate(F.slice(items, begin, _BLOCK), start, step)
            return _let(own, lambda o: F.struct(o["at"].alias("at"), F.concat(state["blocks"], F.array(o["found"])).alias("blocks")))

        start = F.struct(first.cast("bigint").alias("at"), F.array().cast(f"array<{_SPANS}>").alias("blocks"))
        begins = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_BLOCK))
        return F.flatten(F.aggregate(begins, start, block, lambda state: state["blocks"]))

    return _let(items, blocks)


def _spans(gaps: Column, matches: Column, kind: int) -> Column:
    """Spans of all ``matches`` (structs of the matched string, its value, and whether it counts).

    ``gaps`` holds the lengths of what lies between the matches.
    """
    length = lambda piece: F.coalesce(F.length(piece["match"]["all"]), F.lit(0))

    def shown(at: Column, piece: Column) -> Column:
        begin = at + piece["gap"]
        span = [begin.alias("start"), F.lit(kind).alias("kind"), (begin + length(piece)).alias("end"), piece["match"]["value"].alias("value")]
        return F.when(piece["match"]["counts"], F.struct(*span))

    pieces = F.zip_with(gaps, matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    return _scan(pieces, F.lit(0), lambda at, piece: at + piece["gap"] + length(piece), shown)


def _without_touching(spans: Column) -> Column:
    """Sorted spans without the models' own that touch one of a pattern: one look from either side."""
    own = lambda s: s["kind"] == KINDS.index("random")
    reached = lambda at, s: F.when(own(s), at).otherwise(F.greatest(at, s["end"]))
    left = _scan(spans, F.lit(0), reached, lambda at, s: F.when(~own(s) | (at <= s["start"]), s))
    next_begin = lambda at, s: F.when(own(s), at).otherwise(F.least(at, s["start"]))
    right = _scan(F.reverse(left), F.lit((1 << 63) - 1), next_begin, lambda at, s: F.when(~own(s) | (at >= s["end"]), s))
    return F.reverse(right)


def _with_spans(df: DataFrame, out: str, pattern: str, kind: str) -> DataFrame:
    """Add column ``out`` with the spans of one pattern in column _text."""
    p = F.lit(pattern)
    value = 2 if kind == "assign" else 0
    matches = F.zip_with(
        F.regexp_extract_all("_text", p, F.lit(0)),
        F.regexp_extract_all("_text", p, F.lit(value)) if value else F.array().cast("array<string>"),
        lambda all_, part: F.struct(
            all_.alias("all"),
            F.coalesce(part, all_).alias("value"),
            (F.length(part) >= _LEAST_VALUE if value else F.lit(True)).alias("counts"),
        ),
    )
    gaps = F.transform(F.split("_text", pattern, -1), F.length)
    spans = F.when(F.size("_matches") > 0, _spans(gaps, F.col("_matches"), KINDS.index(kind)))
    return (
        df.withColumn("_matches", matches)
        .withColumn(out, F.coalesce(spans, F.array().cast(_SPANS)))
        .drop("_matches")
    )


def fit_log_ratios(samples: DataFrame) -> list[float]:
    """Fit both models on a table (value, random) of labelled strings.

    Returns, for every pair of neighbouring characters of the models' alphabet,
    the logarithm of the ratio of its probabilities: a list of fixed size, 0
    for other characters.  Two digits count for neither side, for the numbers
    in ordinary texts look random too.
    """
    n = len(_ALPHABET) + 1
    at = F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("at")
    pairs = samples.filter(F.length("value") >= 2).select("value", "random", at)
    first = F.substring(F.col("value"), F.col("at"), F.lit(1))
    second = F.substring(F.col("value"), F.col("at") + 1, F.lit(1))
    counts = [[[0.0] * n for _ in range(n)] for _ in range(2)]
    for row in pairs.groupBy("random", first.alias("a"), second.alias("b")).count().collect():
        a, b = _ALPHABET.find(row["a"]) + 1, _ALPHABET.find(row["b"]) + 1
        counts[bool(row["random"])][a][b] += row["count"]
    ratios = [0.0] * (n * n)
    for a in range(1, n):
        ordinary, random = (counts[r][a] for r in (0, 1))
        for b in range(1, n):
            if (_ALPHABET[a - 1] + _ALPHABET[b - 1]).isdigit():
                continue
            p_random = (random[b] + 1) / (sum(random[1:]) + n)
            p_ordinary = (ordinary[b] + 1) / (sum(ordinary[1:]) + n)
            ratios[a * n + b] = round(math.log(p_random / p_ordinary), 4)
    return ratios


def labelled_samples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """(value, random): words of at most ``documents`` documents, and digests of their texts as random strings."""
    # Ids alone are sorted; the texts of the few chosen are looked up.
    ids = docs.filter(F.length(text_col) > 0).select(F.col(id_col).alias("_id"))
    ids = ids.orderBy(F.xxhash64("_id"), "_id").limit(documents)
    chosen = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(ids), "_id")
    digest = F.sha2("_text", 512)
    random = F.array(digest, F.base64(F.unhex(digest)), F.upper(F.base64(F.unhex(digest))))
    words = F.regexp_extract_all("_text", F.lit("[A-Za-z]{6,}"), F.lit(0))
    both = F.array(
        F.struct(words.alias("values"), F.lit(False).alias("random")),
        F.struct(random.alias("values"), F.lit(True).alias("random")),
    )
    return chosen.select(F.inline(both)).select(F.explode("values").alias("value"), "random")


def _log_ratio(value: Column, ratios: Column) -> Column:
    """The sum over all neighbouring characters of a string, in time linear in its length."""
    n = len(_ALPHABET) + 1
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(_ALPHABET), c))

    def total(codes: Column) -> Column:
        following = F.slice(codes, F.lit(2), F.size(codes))
        pairs = F.zip_with(codes, following, lambda a, b: F.coalesce(F.get(ratios, a * n + b), F.lit(0.0)))
        return F.aggregate(pairs, F.lit(0.0), lambda total, ratio: total + ratio)

    return _let(codes, total)


def _stretches(span: Column, ratios: Column, least: float) -> Column:
    """Spans of the random strings in a candidate.

    A running sum over its parts begins anew where it falls to 0, or by
    ``least`` below its peak; a stretch reaches from such a beginning to the
    peak.  Where no stretch is long enough, the candidate counts as a whole.
    """
    ends = "array<struct<begin:int,end:int>>"

    def state(at: Column, total: Column, begin: Column, peak: Column, end: Column, found: Column) -> Column:
        fields = {"at": at, "total": total, "begin": begin, "peak": peak, "end": end, "found": found}
        return F.struct(*[c.alias(name) for name, c in fields.items()])

    def found(s: Column) -> Column:
        counts = (s["peak"] >= least) & (s["end"] - s["begin"] >= _LEAST_RANDOM)
        new = F.array(F.struct(s["begin"].alias("begin"), s["end"].alias("end")))
        return F.when(counts, F.concat(s["found"], new)).otherwise(s["found"])

    def step(s: Column, part: Column) -> Column:
        at, total = s["at"] + part["length"], s["total"] + part["ratio"]
        anew = state(at, F.lit(0.0), at, F.lit(0.0), at, found(s))
        higher = state(at, total, s["begin"], total, at, s["found"])
        lower = state(at, total, s["begin"], s["peak"], s["end"], s["found"])
        return F.when((total <= 0) | (total <= s["peak"] - least), anew).when(total > s["peak"], higher).otherwise(lower)

    def scored(part: Column) -> Column:
        ratio = F.when(part.rlike("^[A-Za-z0-9+]."), _log_ratio(part, ratios)).otherwise(F.lit(0.0))
        return F.struct(F.length(part).alias("length"), ratio.alias("ratio"))

    def shown(begin: Column, end: Column) -> Column:
        value = F.substring(span["value"], begin + 1, end - begin)
        first = span["start"] + begin
        return F.struct(first.alias("start"), span["kind"].alias("kind"), (span["start"] + end).alias("end"), value.alias("value"))

    parts = F.transform(F.regexp_extract_all(span["value"], F.lit(_PART), F.lit(0)), scored)
    zero = F.lit(0)
    start = state(zero, F.lit(0.0), zero, F.lit(0.0), zero, F.array().cast(ends))
    inside = F.transform(F.aggregate(parts, start, step, found), lambda s: shown(s["begin"], s["end"]))
    whole = F.filter(F.array(span), lambda s: _log_ratio(s["value"], ratios) >= least)
    return F.flatten(F.transform(F.array(inside), lambda some: F.when(F.size(some) > 0, some).otherwise(whole)))


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    show = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, show), ",")


def find_secrets(
    docs: DataFrame,
    log_ratios: list[float],
    id_col: str = "doc_id",
    text_col: str = "text",
    least_log_ratio: float = LEAST_LOG_RATIO,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, base, spans, base_spans, all_spans.

    ``base`` holds the spans of the three patterns and ``spans`` those and the
    models' own, both as arrays of (start, kind, end, value) in order;
    ``base_spans`` and ``all_spans`` write them as ``kind:start:end``, joined by
    commas.  The models report only strings that touch no base span.  A null or
    empty text has no spans.  Repeated rows give repeated results; other columns
    of ``docs`` are ignored.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    for out, pattern, kind in (
        ("_assign", _ASSIGN, "assign"),
        ("_access", _ACCESS, "access"),
        ("_hex", _HEX, "hex"),
        ("_random", _CANDIDATE, "random"),
    ):
        found = _with_spans(found, out, pattern, kind)
    ratios = F.from_json(F.lit(json.dumps(log_ratios)), "array<double>")
    added = F.flatten(F.transform("_random", lambda s: _stretches(s, ratios, least_log_ratio)))
    found = found.select("doc_id", F.array_sort(F.concat("_assign", "_access", "_hex")).alias("base"), added.alias("_added"))
    spans = F.when(F.size("_added") > 0, _without_touching(F.array_sort(F.concat("base", "_added"))))
    found = found.select("doc_id", "base", F.coalesce(spans, F.col("base")).alias("spans"))
    return found.select("*", _joined(F.col("base")).alias("base_spans"), _joined(F.col("spans")).alias("all_spans"))


def count_kind(spans: str, kind: str) -> Column:
    """How many spans of one kind an array column holds."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")
