"""Find and read the loan tables, as Parquet or as CSV with a header row."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from riskweave import filesystem, schema
from riskweave.functions import names
from riskweave.functions.csv_text import EXPORT_DIALECT
from riskweave.functions.names import Field, quoted
from riskweave.session import map_concurrently
from riskweave.sources.csv_tables import CsvTable

Tables = Mapping[str, DataFrame]

# The conventional source file name for each table.
SOURCE_FILE_NAMES = {
    "app_train": "application_train_cleaned.csv",
    "app_test": "application_test_cleaned.csv",
    "bureau": "bureau_cleaned.csv",
    "prev_applications": "previous_application_cleaned.csv",
    "installments": "installments_payments.csv",
    "pos_balance": "POS_CASH_balance.csv",
    "card_balance": "credit_card_balance.csv",
    "bureau_balance": "bureau_balance.csv",
}


def find_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    raw_dir: str | None = None,
    csv_only: bool = False,
) -> str:
    """Return the path of ``NAME.parquet``, ``NAME.csv`` or the source file; each may be a file or a directory.

    The four raw history tables are looked up in ``raw_dir`` if it is given.
    """
    base_dir = raw_dir if raw_dir and name in schema.RAW_TABLES else data_dir
    csv_names = (f"{name}.csv", SOURCE_FILE_NAMES.get(name, f"{name}.csv"))
    candidates = csv_names if csv_only else (f"{name}.parquet", *csv_names)
    for candidate in candidates:
        if filesystem.exists(spark, f"{base_dir}/{candidate}"):
            return f"{base_dir}/{candidate}"
    raise FileNotFoundError(
        f"{base_dir} has none of {', '.join(dict.fromkeys(candidates))}"
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, raw_dir: str | None = None
) -> DataFrame:
    return _read_path(spark, find_table(spark, data_dir, name, raw_dir), name)


def read_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str],
    raw_dir: str | None = None,
) -> Tables:
    return map_concurrently(
        spark, lambda name: read_table(spark, data_dir, name, raw_dir), table_names
    )


def fingerprint_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str],
    raw_dir: str | None = None,
) -> dict[str, str]:
    """Hash each table's file paths, sizes and modification times, without opening any file."""

    def fingerprint_table(name: str) -> str:
        path = find_table(spark, data_dir, name, raw_dir)
        files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        return files_df.selectExpr(
            "hex(bit_xor(xxhash64(path, length, modificationTime)))"
        ).first()[0]

    return map_concurrently(spark, fingerprint_table, table_names)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read scores ``(scorecard, sk_id_curr, p)`` from any Parquet table or ``.csv`` path."""
    return _read_path(spark, path, schema.SCORES)


def _read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    df = (
        _read_csv(spark, path, name)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    normalized_names = names.make_unique_names(column.lower() for column in df.columns)
    if normalized_names != df.columns:
        df = df.toDF(*normalized_names)
    return schema.require_columns(df, name, schema.KEY_COLUMNS.get(name, ()))


def _read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Infer the schema and sanitize column names. Known columns stay numeric or string despite malformed values."""
    csv_table = CsvTable(spark, path, EXPORT_DIALECT)
    numeric_columns = (*schema.ID_COLUMNS, *schema.BEHAVIOUR_COLUMNS.get(name, ()))

    def resolve_type(column: str, inferred_type: str) -> str:
        if column.lower() in schema.TEXT_COLUMNS:
            return "string"
        if column.lower() in numeric_columns and inferred_type == "string":
            return "bigint" if column.lower() in schema.ID_COLUMNS else "double"
        return inferred_type

    types = {
        column: resolve_type(column, inferred_type)
        for column, inferred_type in csv_table.types.items()
    }
    df = csv_table.read(types)
    normalized_names = names.make_unique_names(
        names.safe_name(column).lower() for column in types
    )
    fields = [
        Field(
            new,
            (
                f"try_cast({quoted(old)} AS BIGINT)"
                if new in schema.ID_COLUMNS
                else quoted(old)
            ),
            new,
        )
        for old, new in zip(df.columns, normalized_names)
    ]
    return names.project(df, fields)
