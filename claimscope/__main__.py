"""Command line: run the scoring, fitting or evaluation job over a folder of inputs.

    python -m claimscope flags    --inputs FOLDER --out PATH
    python -m claimscope fit      --inputs FOLDER --out PATH
    python -m claimscope evaluate --inputs FOLDER --out PATH
    python -m claimscope review-queue --inputs FOLDER --out PATH

The result is written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from claimscope.plans import scoring

JOBS = {
    "flags": scoring.claim_fraud_flags,
    "flags-restart": scoring.claim_fraud_flags_restart,
    "fit": scoring.fraud_model_fit,
    "score": scoring.score_claims,
    "evaluate": scoring.validation_evaluation,
    "rollup": scoring.provider_flag_rollup,
    "review-queue": scoring.provider_review_queue,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="claimscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--inputs", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="where to write the result as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"claimscope-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.inputs).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
