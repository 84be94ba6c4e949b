"""Column expressions of the claims job, all JVM-side built-ins.

These build :class:`~pyspark.sql.Column` objects only; nothing here runs a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def plain_procedure_code(code: Column) -> Column:
    """Drop one trailing ``.0`` from a code exported as a float (``7092.0``).

    Every other text, and null, stays as it is: no trimming, no case change.
    """
    return F.when(code.endswith(".0"), code.substr(F.lit(1), F.length(code) - F.lit(2))).otherwise(code)


def lenient_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text; null when it is not a real date in that form."""
    return F.when(text.rlike(_DATE_SHAPE), F.try_to_date(text, DATE_FORMAT))


def strict_date(text: Column, name: str) -> Column:
    """Parse ``yyyy-MM-dd`` text; stop the job on any text that is not such a date.

    Null stays null.  The check does not depend on the session's ANSI setting.
    """
    parsed = lenient_date(text)
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"malformed {name}: '"), text, F.lit("'"))),
    ).otherwise(parsed)


def stay_length(admission: Column, discharge: Column) -> Column:
    """Days from admission to discharge, counting both days; null if either is null."""
    return (F.datediff(discharge, admission) + F.lit(1)).cast("int")


def renal_flag(text: Column) -> Column:
    """``'Y'`` is 1, decimal digit text is that integer, null stays null.

    Any other text stops the job.
    """
    return (
        F.when(text.isNull(), F.lit(None).cast("bigint"))
        .when(text == F.lit("Y"), F.lit(1).cast("bigint"))
        .when(text.rlike("^[0-9]+$"), text.cast("bigint"))
        .otherwise(
            F.raise_error(F.concat(F.lit("malformed RenalDiseaseIndicator: '"), text, F.lit("'"))).cast("bigint")
        )
    )


def chronic_flag(code: Column) -> Column:
    """Chronic condition code 2 (has not) becomes 0; every other value is kept."""
    return F.when(code == F.lit(2), F.lit(0).cast("bigint")).otherwise(code)


def death_flag(dod: Column) -> Column:
    """1 when a date of death is present, else 0."""
    return F.when(dod.isNotNull(), F.lit(1)).otherwise(F.lit(0))


def threshold_flag(probability: Column, threshold: float) -> Column:
    """1 when ``probability >= threshold``; NaN and null give 0.

    Spark orders NaN above every number, so NaN is excluded explicitly.
    """
    return F.when(
        probability.isNotNull() & ~F.isnan(probability) & (probability >= F.lit(threshold)),
        F.lit(1),
    ).otherwise(F.lit(0))
