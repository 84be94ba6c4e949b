"""Claims that a provider seems to have copied from one member to another.

Two claims are alike if they share most of their codes.  Pairs are found through
rare codes: sets that share three quarters of their codes also share one of the
rarest few of either, so only those are looked up, and a code that is on almost
every claim brings no claims together unless nothing rarer is on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.functions.columns import plain_procedure_code
from claimscope.operators.prepare import stack_claims
from claimscope.sources.schemas import DIAGNOSIS_POSITIONS, PROCEDURE_POSITIONS
from claimscope.sources.store import RunFolder
from claimscope.sources.tables import ClaimInputs

FEWEST_CODES = 3
# Least share of the codes on either claim that are on both, in percent.
LEAST_PERCENT = 75

_CLAIM = ["Provider", "BeneID", "ClaimID"]


def claim_codes(claims: DataFrame) -> DataFrame:
    """Provider, BeneID, ClaimID and the sorted distinct codes on all rows of a claim, marked by kind."""
    marked = [F.concat(F.lit("d"), F.col(c)) for c in DIAGNOSIS_POSITIONS]
    marked += [F.concat(F.lit("p"), plain_procedure_code(F.col(c))) for c in PROCEDURE_POSITIONS]
    rows = claims.select(*_CLAIM, F.array_sort(F.array_distinct(F.array_compact(F.array(*marked)))).alias("codes"))
    # Repeated rows hold equal lists, of which a set keeps one before the shuffle.
    merged = F.array_sort(F.array_distinct(F.flatten(F.collect_set("codes"))))
    return rows.groupBy(*_CLAIM).agg(merged.alias("codes"))


def similar_sets(sets: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """(Provider, codes_1, codes_2, similarity) of a provider's different code sets that are alike, each pair once.

    ``sets`` has distinct rows (Provider, codes).  They are numbered, and read more
    than once, so it should be a written table.
    """
    sets = sets.select("Provider", "codes", F.size("codes").alias("size"), F.monotonically_increasing_id().alias("set"))
    # A code in no other set of its provider only counts for the size: it can't be shared.
    cells = sets.select("Provider", "set", "size", F.explode("codes").alias("code"))
    counts = cells.groupBy("Provider", "code").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    ranked = cells.join(counts, ["Provider", "code"]).groupBy("Provider", "set", "size")
    ranked = ranked.agg(F.array_sort(F.collect_list(F.struct("n", "code"))).alias("by_rarity"))
    needed = F.ceil(F.col("size") * percent / 100)
    rare = F.slice("by_rarity", F.lit(1), F.greatest(F.size("by_rarity") - needed + 1, F.lit(0)).cast("int"))
    index = ranked.select("Provider", "set", "size", F.col("by_rarity.code").alias("codes"), F.explode(rare).alias("rare"))
    index = index.select("Provider", F.col("rare.code").alias("code"), "set", "size", "codes")

    one, other = (index.toDF("Provider", "code", f"set_{i}", f"size_{i}", f"codes_{i}") for i in (1, 2))
    less, more = (f("size_1", "size_2") for f in (F.least, F.greatest))
    pairs = one.join(other, ["Provider", "code"]).filter((F.col("set_1") < F.col("set_2")) & (less * 100 >= more * percent))
    shared = F.size(F.array_intersect("codes_1", "codes_2"))
    either = F.col("size_1") + F.col("size_2") - shared
    alike = pairs.filter(shared * 100 >= either * percent)
    alike = alike.select("Provider", "set_1", "set_2", (shared / either).alias("similarity")).distinct()
    for i in (1, 2):
        alike = alike.join(sets.select(F.col("set").alias(f"set_{i}"), F.col("codes").alias(f"own_{i}")), f"set_{i}")
    return alike.select("Provider", F.least("own_1", "own_2").alias("codes_1"), F.greatest("own_1", "own_2").alias("codes_2"), "similarity")


def copied_pairs(claims: DataFrame, run: RunFolder) -> DataFrame:
    """Pairs of alike claims of one provider for different members, each once, by ascending member."""
    coded = claim_codes(claims).filter(F.size("codes") >= FEWEST_CODES)
    coded = run.materialize(coded.filter("Provider IS NOT NULL AND BeneID IS NOT NULL"), "claim_codes")
    sets = run.materialize(coded.groupBy("Provider", "codes").agg(F.count(F.lit(1)).alias("n")), "code_sets")
    # A set of one claim has no equal one.
    equal = sets.filter("n > 1").select("Provider", F.col("codes").alias("codes_1"), F.col("codes").alias("codes_2"), F.lit(1.0).alias("similarity"))
    pairs = run.materialize(equal.unionByName(similar_sets(sets)), "alike_sets")
    for i in (1, 2):
        own = coded.select("Provider", F.col("codes").alias(f"codes_{i}"), F.struct("BeneID", "ClaimID").alias(f"claim_{i}"))
        pairs = pairs.join(own, ["Provider", f"codes_{i}"])
    in_order = F.col("claim_1.BeneID") < F.col("claim_2.BeneID")
    # Of equal sets both orders of a pair are there, of different ones either may be.
    found = pairs.filter(in_order | ((F.col("codes_1") != F.col("codes_2")) & (F.col("claim_1.BeneID") > F.col("claim_2.BeneID"))))

    def side(first: bool, field: str) -> Column:
        return F.when(in_order == first, F.col(f"claim_1.{field}")).otherwise(F.col(f"claim_2.{field}"))

    return found.select(
        "Provider",
        side(True, "ClaimID").alias("ClaimID_1"),
        side(True, "BeneID").alias("BeneID_1"),
        side(False, "ClaimID").alias("ClaimID_2"),
        side(False, "BeneID").alias("BeneID_2"),
        "similarity",
    )


def copied_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a provider's claims with nearly the same codes, billed for different members."""
    inputs = ClaimInputs.in_folder(folder)
    stacked = stack_claims(inputs.read(spark, "inpatient_claims"), inputs.read(spark, "outpatient_claims"))
    return copied_pairs(stacked, RunFolder(spark))


_CELLS_SQL = ", ".join(
    [f"'d' || {c}" for c in DIAGNOSIS_POSITIONS] + [rf"'p' || regexp_replace({c}, '\.0$', '')" for c in PROCEDURE_POSITIONS]
)
# Every pair of a provider's claims compared.
COPIED_CLAIMS_SQL = f"""
WITH stacked AS (SELECT * FROM inpatient_claims UNION ALL BY NAME SELECT * FROM outpatient_claims),
cells AS (SELECT Provider, BeneID, ClaimID, unnest([{_CELLS_SQL}]) AS code FROM stacked),
claims AS (
    SELECT Provider, BeneID, ClaimID, list(DISTINCT code) AS codes FROM cells
    WHERE code IS NOT NULL GROUP BY ALL HAVING count(DISTINCT code) >= {FEWEST_CODES}
),
pairs AS (
    SELECT a.Provider, a.ClaimID AS ClaimID_1, a.BeneID AS BeneID_1, b.ClaimID AS ClaimID_2, b.BeneID AS BeneID_2,
           len(list_intersect(a.codes, b.codes)) AS shared, len(a.codes) + len(b.codes) AS total
    FROM claims a JOIN claims b ON a.Provider = b.Provider AND a.BeneID < b.BeneID
)
SELECT Provider, ClaimID_1, BeneID_1, ClaimID_2, BeneID_2, shared / (total - shared) AS similarity
FROM pairs WHERE 100 * shared >= {LEAST_PERCENT} * (total - shared)
"""
