"""Readers for the claims job's inputs.

Inputs are read with the fixed schemas of :mod:`claimscope.sources.schemas`.
Parquet folders are the normal form; header CSV files, as claim extracts are
often delivered, are read with the same schemas.  Only the columns a step asks
for are materialised, since Parquet scans prune columns and push filters.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from claimscope.sources.schemas import (
    BENEFICIARY_SCHEMA,
    ENCODING_SCHEMA,
    INPATIENT_SCHEMA,
    OUTPATIENT_SCHEMA,
    PROVIDER_LABEL_SCHEMA,
    PROVIDER_LIST_SCHEMA,
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "inpatient_claims": INPATIENT_SCHEMA,
    "outpatient_claims": OUTPATIENT_SCHEMA,
    "beneficiaries": BENEFICIARY_SCHEMA,
    "provider_list": PROVIDER_LIST_SCHEMA,
    "provider_labels": PROVIDER_LABEL_SCHEMA,
    "diagnosis_encoding": ENCODING_SCHEMA,
    "procedure_encoding": ENCODING_SCHEMA,
}


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read one input with a fixed schema; ``fmt`` is ``parquet`` or ``csv``.

    Columns of CSV files are found by their names in the header, in any order;
    others are ignored and a missing one is an error, as is a second file with
    another order.
    """
    if fmt == "csv":
        reader = spark.read.option("header", True)
        header = reader.csv(path).columns
        missing = [f.name for f in schema if f.name not in header]
        if missing:
            raise ValueError(f"{path} has no column {', '.join(missing)}")
        as_filed = StructType([schema[c] if c in schema.names else StructField(c, StringType()) for c in header])
        reader = reader.schema(as_filed).option("enforceSchema", False).option("mode", "FAILFAST")
        return reader.csv(path).select(*schema.names)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    raise ValueError(f"unsupported input format: {fmt}")


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(folder, f"{name}.{fmt}")


@dataclass(frozen=True)
class ClaimTables:
    """The job's inputs as tables that are already there, such as parts of a batch; a table not given is empty."""

    tables: dict[str, DataFrame]

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        given = self.tables.get(name)
        return spark.createDataFrame([], TABLE_SCHEMAS[name]) if given is None else given


@dataclass(frozen=True)
class ClaimInputs:
    """Locations of the job's inputs; any of them may be absent for a step."""

    inpatient: str
    outpatient: str
    beneficiaries: str
    providers: str | None = None
    labels: str | None = None
    diagnosis_encoding: str | None = None
    procedure_encoding: str | None = None
    fmt: str = "parquet"

    @classmethod
    def in_folder(cls, folder: str, fmt: str = "parquet") -> "ClaimInputs":
        """Inputs named ``<table>.<fmt>`` inside one folder."""
        return cls(
            inpatient=table_path(folder, "inpatient_claims", fmt),
            outpatient=table_path(folder, "outpatient_claims", fmt),
            beneficiaries=table_path(folder, "beneficiaries", fmt),
            providers=table_path(folder, "provider_list", fmt),
            labels=table_path(folder, "provider_labels", fmt),
            diagnosis_encoding=table_path(folder, "diagnosis_encoding", fmt),
            procedure_encoding=table_path(folder, "procedure_encoding", fmt),
            fmt=fmt,
        )

    def path_of(self, name: str) -> str:
        attr = {
            "inpatient_claims": self.inpatient,
            "outpatient_claims": self.outpatient,
            "beneficiaries": self.beneficiaries,
            "provider_list": self.providers,
            "provider_labels": self.labels,
            "diagnosis_encoding": self.diagnosis_encoding,
            "procedure_encoding": self.procedure_encoding,
        }[name]
        if attr is None:
            raise ValueError(f"input {name} is not configured")
        return attr

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_table(spark, self.path_of(name), TABLE_SCHEMAS[name], self.fmt)
