"""Code features for training: fraud shares seen at other providers only.

A lookup fitted on all labelled providers tells a classifier part of the answer:
a code that one provider bills alone has that provider's own label as its share.
Here each claim's codes get the shares among all *other* labelled providers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators.encoding import (
    DIAGNOSIS_CODE_COLUMNS,
    PROCEDURE_CODE_COLUMNS,
    UNKNOWN_SHARE,
    encoded_columns,
    target_encode,
)
from claimscope.operators.joins import join_checked
from claimscope.operators.prepare import ROW_ID, stack_claims, type_claims
from claimscope.plans.preparation import STACKED_CLAIMS_SQL
from claimscope.sources.store import RunFolder
from claimscope.sources.tables import ClaimInputs

# The code columns of each kind of code; the two kinds never share a count.
_KINDS = {"diagnosis": DIAGNOSIS_CODE_COLUMNS, "procedure": PROCEDURE_CODE_COLUMNS}
_CODE_COLUMNS = [*DIAGNOSIS_CODE_COLUMNS, *PROCEDURE_CODE_COLUMNS]


def _cells(rows: DataFrame) -> DataFrame:
    """One row per code of a claim, and one without code for a claim that has none.

    Kinds and columns are numbers in their order above: there are many cells, and names would be most of each.
    """
    cells = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(_CODE_COLUMNS.index(column)).alias("place"), F.col(column).alias("code"))
        for kind, columns in enumerate(_KINDS.values()) for column in columns
    ])
    filled = F.filter(cells, lambda cell: cell["code"].isNotNull())
    return rows.select(ROW_ID, "ClaimID", "Provider", F.explode_outer(filled).alias("cell")).select("*", "cell.*").drop("cell")


def _share(fraud: Column, n: Column) -> Column:
    return F.try_divide(fraud.cast("double"), n)


def encode_by_others(claims: DataFrame, labels: DataFrame, run: RunFolder) -> DataFrame:
    """ClaimID, Provider and both class shares of every code column, for every claim row.

    ``claims`` holds procedure codes in plain form.  A provider's own claims and
    label play no part in the shares of its codes.  A null code, or one that no
    other labelled provider has, gets 0.5 and 0.5.

    Codes of labelled providers' claims are looked up by provider and code in one
    join; the other claims take the shares among all labelled providers, from a
    lookup that is broadcast while it is small.
    """
    known = labels.select("Provider", (F.col("PotentialFraud") == "Yes").cast("long").alias("fraud"))
    claims = claims.select("ClaimID", "Provider", *_CODE_COLUMNS)
    labelled = join_checked(claims, known.select("Provider"), "Provider", "left_semi")
    # Written, so that the row numbers stay as they are.
    labelled = run.materialize(labelled.withColumn(ROW_ID, F.monotonically_increasing_id()), "labelled_claims")
    cells = _cells(labelled)

    own = cells.filter("code IS NOT NULL").groupBy("Provider", "kind", "code").agg(F.count(F.lit(1)).alias("n"))
    own = join_checked(own, known, "Provider", "inner").withColumn("fraud", F.col("fraud") * F.col("n"))
    own = run.materialize(own, "codes_of_providers")
    total = own.groupBy("kind", "code").agg(F.sum("n").alias("all_n"), F.sum("fraud").alias("all_fraud"))
    total = run.materialize(total, "codes")

    others = join_checked(own, total, ["kind", "code"], "inner").select(
        "Provider", "kind", "code", _share(F.col("all_fraud") - F.col("fraud"), F.col("all_n") - F.col("n")).alias("p1")
    )
    others = run.materialize(others, "shares_of_others")
    found = join_checked(cells, others, ["Provider", "kind", "code"], "left")
    by_row = found.groupBy(ROW_ID, "ClaimID", "Provider").agg(
        *[F.max(F.when(F.col("place") == place, F.col("p1"))).alias(column) for place, column in enumerate(_CODE_COLUMNS)]
    )
    shares = [
        F.coalesce(share, F.lit(UNKNOWN_SHARE)).alias(f"{column}_class_{k}")
        for column in _CODE_COLUMNS
        for k, share in enumerate((1 - F.col(column), F.col(column)))
    ]
    seen = by_row.select("ClaimID", "Provider", *shares)

    rest = join_checked(claims, known.select("Provider"), "Provider", "left_anti")
    p1 = _share(F.col("all_fraud"), F.col("all_n"))
    for kind, columns in enumerate(_KINDS.values()):
        lookup = total.filter(F.col("kind") == kind).select("code", (1 - p1).alias("p0"), p1.alias("p1"))
        rest = target_encode(rest, lookup, columns)
    return seen.unionByName(rest.select(*seen.columns))


def leak_free_code_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every claim's codes as fraud shares among the other labelled providers."""
    inputs = ClaimInputs.in_folder(folder)
    claims = type_claims(stack_claims(inputs.read(spark, "inpatient_claims"), inputs.read(spark, "outpatient_claims")))
    return encode_by_others(claims, inputs.read(spark, "provider_labels"), RunFolder(spark))


def _counts_sql(kind: str) -> str:
    """Per code, and per labelled provider and code: how many cells, and how many of them fraud."""
    cells = ", ".join(rf"regexp_replace({c}, '\.0$', '')" if kind == "procedure" else c for c in _KINDS[kind])
    return f"""{kind}_own AS (
    SELECT c.Provider, c.code, count(*) AS n, count(*) FILTER (WHERE l.PotentialFraud = 'Yes') AS fraud
    FROM (SELECT Provider, unnest([{cells}]) AS code FROM stacked) c JOIN provider_labels l ON c.Provider = l.Provider
    WHERE c.code IS NOT NULL GROUP BY ALL
),
{kind}_all AS (SELECT code, sum(n) AS n, sum(fraud) AS fraud FROM {kind}_own GROUP BY code)"""


def _leak_free_sql() -> str:
    joins, values = [], []
    for kind, columns in _KINDS.items():
        for c in columns:
            code = rf"regexp_replace(s.{c}, '\.0$', '')" if kind == "procedure" else f"s.{c}"
            joins.append(f"LEFT JOIN {kind}_all a_{c} ON a_{c}.code = {code}")
            joins.append(f"LEFT JOIN {kind}_own o_{c} ON o_{c}.code = {code} AND o_{c}.Provider = s.Provider")
            share = f"(a_{c}.fraud - coalesce(o_{c}.fraud, 0)) / nullif(a_{c}.n - coalesce(o_{c}.n, 0), 0)"
            first, second = encoded_columns([c])
            values += [f"coalesce(1 - {share}, 0.5) AS {first}", f"coalesce({share}, 0.5) AS {second}"]
    line = "\n"
    return (
        f"WITH {STACKED_CLAIMS_SQL},\n{_counts_sql('diagnosis')},\n{_counts_sql('procedure')}\n"
        f"SELECT s.ClaimID, s.Provider, {', '.join(values)}\nFROM stacked s\n{line.join(joins)}"
    )


# Fraud share of each code among the labelled providers other than the claim's own.
LEAK_FREE_CODE_FEATURES_SQL = _leak_free_sql()
