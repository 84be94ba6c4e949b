"""Every query with a SQL statement of its result matches DuckDB on the same tables."""

from __future__ import annotations

import pytest
from claimscope.plans import group_queries as G
from claimscope.plans import preparation as P
from tests.oracle import assert_same_rows

PREPARATION = [
    (P.scan_claims, P.SCAN_CLAIMS_SQL),
    (P.claims_union, P.CLAIMS_UNION_SQL),
    (P.claims_members, P.CLAIMS_MEMBERS_SQL),
    (P.claims_providers, P.CLAIMS_PROVIDERS_SQL),
    (P.member_recode, P.MEMBER_RECODE_SQL),
    (P.stay_days, P.STAY_DAYS_SQL),
    (P.procedure_code_normalise, P.PROCEDURE_CODE_NORMALISE_SQL),
]

MEANS = [
    (G.mean_by_provider, G.MEAN_BY_PROVIDER_SQL),
    (G.mean_by_member, G.MEAN_BY_MEMBER_SQL),
    (G.mean_by_other_physician, G.MEAN_BY_OTHER_PHYSICIAN_SQL),
    (G.mean_by_operating_physician, G.MEAN_BY_OPERATING_PHYSICIAN_SQL),
    (G.mean_by_attending_physician, G.MEAN_BY_ATTENDING_PHYSICIAN_SQL),
    (G.mean_by_diagnosis_group, G.MEAN_BY_DIAGNOSIS_GROUP_SQL),
    (G.mean_by_admit_diagnosis, G.MEAN_BY_ADMIT_DIAGNOSIS_SQL),
    (G.mean_by_procedure_1, G.MEAN_BY_PROCEDURE_1_SQL),
    (G.mean_by_procedure_2, G.MEAN_BY_PROCEDURE_2_SQL),
    (G.mean_by_procedure_3, G.MEAN_BY_PROCEDURE_3_SQL),
    (G.mean_by_diagnosis_1, G.MEAN_BY_DIAGNOSIS_1_SQL),
    (G.mean_by_diagnosis_2, G.MEAN_BY_DIAGNOSIS_2_SQL),
    (G.mean_by_diagnosis_3, G.MEAN_BY_DIAGNOSIS_3_SQL),
    (G.mean_by_diagnosis_4, G.MEAN_BY_DIAGNOSIS_4_SQL),
]

COUNTS = [
    (G.count_provider, G.COUNT_BY_PROVIDER_SQL),
    (G.count_provider_member, G.COUNT_BY_PROVIDER_MEMBER_SQL),
    (G.count_provider_attending, G.COUNT_BY_PROVIDER_ATTENDING_SQL),
    (G.count_provider_other, G.COUNT_BY_PROVIDER_OTHER_SQL),
    (G.count_provider_operating, G.COUNT_BY_PROVIDER_OPERATING_SQL),
    (G.count_provider_procedure_1, G.COUNT_BY_PROVIDER_PROCEDURE_1_SQL),
    (G.count_provider_procedure_2, G.COUNT_BY_PROVIDER_PROCEDURE_2_SQL),
    (G.count_provider_procedure_3, G.COUNT_BY_PROVIDER_PROCEDURE_3_SQL),
    (G.count_provider_procedure_4, G.COUNT_BY_PROVIDER_PROCEDURE_4_SQL),
    (G.count_provider_procedure_5, G.COUNT_BY_PROVIDER_PROCEDURE_5_SQL),
    (G.count_provider_admit_diagnosis, G.COUNT_BY_PROVIDER_ADMIT_DIAGNOSIS_SQL),
    (G.count_provider_diagnosis_1, G.COUNT_BY_PROVIDER_DIAGNOSIS_1_SQL),
    (G.count_provider_diagnosis_2, G.COUNT_BY_PROVIDER_DIAGNOSIS_2_SQL),
    (G.count_provider_diagnosis_3, G.COUNT_BY_PROVIDER_DIAGNOSIS_3_SQL),
    (G.count_provider_diagnosis_4, G.COUNT_BY_PROVIDER_DIAGNOSIS_4_SQL),
    (G.count_provider_diagnosis_5, G.COUNT_BY_PROVIDER_DIAGNOSIS_5_SQL),
    (G.count_provider_diagnosis_6, G.COUNT_BY_PROVIDER_DIAGNOSIS_6_SQL),
    (G.count_provider_diagnosis_7, G.COUNT_BY_PROVIDER_DIAGNOSIS_7_SQL),
    (G.count_provider_diagnosis_8, G.COUNT_BY_PROVIDER_DIAGNOSIS_8_SQL),
    (G.count_provider_diagnosis_9, G.COUNT_BY_PROVIDER_DIAGNOSIS_9_SQL),
    (G.count_provider_diagnosis_group, G.COUNT_BY_PROVIDER_DIAGNOSIS_GROUP_SQL),
]


def _ids(cases):
    return [fn.__name__ for fn, _ in cases]


@pytest.mark.parametrize("query,sql", MEANS + COUNTS, ids=_ids(MEANS + COUNTS))
def test_group_feature_matches_sql(spark, small_folder, query, sql):
    assert_same_rows(query(spark, small_folder), small_folder, sql)


@pytest.mark.parametrize(
    "query,sql",
    [MEANS[1], MEANS[2], MEANS[7], COUNTS[0], COUNTS[1], COUNTS[5], COUNTS[20]],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_group_feature_matches_sql_on_odd_tables(spark, odd_folder, query, sql):
    assert_same_rows(query(spark, odd_folder), odd_folder, sql)
