"""Claims seen in their groups: episodes of treatment, and amounts unusual for a diagnosis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimscope.functions.columns import lenient_date
from claimscope.operators.joins import join_checked
from claimscope.operators.prepare import stack_claims
from claimscope.sources.store import RunFolder
from claimscope.sources.tables import ClaimInputs

# Days after the end of a claim within which the next one continues the episode.
EPISODE_GAP = 30
# Claims whose members are put in order by one task, on average: its memory does not depend on the size of the tables.
CLAIMS_AT_ONCE = 100_000

# The share of a diagnosis's claims that is paid no more than its limit, and the reciprocal of the rank error.
LIMIT_SHARE = 0.99
LIMIT_ACCURACY = 10_000


def _stacked(spark: SparkSession, folder: str) -> DataFrame:
    inputs = ClaimInputs.in_folder(folder)
    return stack_claims(inputs.read(spark, "inpatient_claims"), inputs.read(spark, "outpatient_claims"))


def episodes(claims: DataFrame, gap: int = EPISODE_GAP, at_once: int = CLAIMS_AT_ONCE) -> DataFrame:
    """One row per member and episode: its days, claims, stays, providers and amount.

    Claims that begin at most ``gap`` days after the end of an earlier one
    continue its episode.  An end before the start, or without a valid date,
    counts as the start; a member's claims without a valid start form one more
    row, without days.  Claims of the same days and provider are added up first,
    so a busy member is a row for each of these, not for each claim.
    """
    start, end = lenient_date(F.col("ClaimStartDt")), lenient_date(F.col("ClaimEndDt"))
    days = claims.groupBy("BeneID", "Provider", start.alias("first"), F.greatest(start, end).alias("last")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("Admitted").alias("stays"), F.sum("InscClaimAmtReimbursed").alias("paid")
    )
    days = days.withColumn("last", F.when(F.col("first").isNotNull(), F.col("last")))
    days = days.repartition(claims.count() // at_once + 1, "BeneID")
    member = Window.partitionBy("BeneID").orderBy("first", "last", "Provider")
    until_now = F.max("last").over(member.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.datediff("first", until_now) > gap, F.col("first").isNotNull())
    numbered = days.withColumn("begins", begins.cast("int")).withColumn("episode", F.sum("begins").over(member))
    return numbered.groupBy("BeneID", "episode").agg(
        F.min("first").alias("first_day"),
        F.max("last").alias("last_day"),
        F.sum("n").alias("n_claims"),
        F.sum("stays").alias("n_stays"),
        F.countDistinct("Provider").alias("n_providers"),
        F.sum("paid").alias("amount"),
    ).drop("episode")


def treatment_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's claims joined into episodes of treatment."""
    return episodes(_stacked(spark, folder))


def unusual_claim_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Claims paid more than 99% of the claims with the same main diagnosis and kind (stay or visit).

    The limit is an amount of the group, found by a mergeable sketch: its rank
    is off by at most 0.01% of the group's claims, and exact in small groups.
    """
    shown = ["ClaimID", "BeneID", "Provider", "Admitted", "ClmDiagnosisCode_1", "InscClaimAmtReimbursed"]
    group = ["Admitted", "ClmDiagnosisCode_1"]
    claims = _stacked(spark, folder).select(*shown).filter("ClmDiagnosisCode_1 IS NOT NULL")
    limit = F.percentile_approx("InscClaimAmtReimbursed", LIMIT_SHARE, LIMIT_ACCURACY)
    limits = RunFolder(spark).materialize(claims.groupBy(*group).agg(limit.alias("limit_amount")), "limits")
    above = join_checked(claims, limits, group, "inner").filter("InscClaimAmtReimbursed > limit_amount")
    return above.select(*shown, "limit_amount")


_DAY_SQL = "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({0} AS DATE) END"
# A claim begins an episode if no other claim of the member covers it or ends shortly before.
TREATMENT_EPISODES_SQL = f"""
WITH claims AS (
    SELECT BeneID, Provider, 1 AS stay, InscClaimAmtReimbursed AS paid,
           {_DAY_SQL.format("ClaimStartDt")} AS s, {_DAY_SQL.format("ClaimEndDt")} AS e FROM inpatient_claims
    UNION ALL
    SELECT BeneID, Provider, 0, InscClaimAmtReimbursed, {_DAY_SQL.format("ClaimStartDt")}, {_DAY_SQL.format("ClaimEndDt")}
    FROM outpatient_claims
),
spans AS (SELECT *, greatest(s, coalesce(e, s)) AS last FROM claims),
starts AS (
    SELECT DISTINCT a.BeneID, a.s FROM spans a WHERE a.s IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM spans b WHERE b.BeneID = a.BeneID AND b.s < a.s AND a.s - b.last <= {EPISODE_GAP})
),
placed AS (
    SELECT c.*, (SELECT max(t.s) FROM starts t WHERE t.BeneID = c.BeneID AND t.s <= c.s) AS episode FROM spans c
)
SELECT BeneID, min(s) AS first_day, CASE WHEN min(s) IS NOT NULL THEN max(last) END AS last_day, count(*) AS n_claims,
       CAST(sum(stay) AS BIGINT) AS n_stays, count(DISTINCT Provider) AS n_providers, sum(paid) AS amount
FROM placed GROUP BY BeneID, episode
"""
