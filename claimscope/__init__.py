"""Claims fraud features and scoring on Spark.

Inpatient and outpatient claims, member and provider tables in; per claim row
a feature table of group means, claim counts and target-encoded codes, a
standardised score from a Spark ML classifier, and a 0/1 fraud flag out.
"""
