"""Read CSV files whose headers differ in column order and count.

Spark's CSV source applies one header to all files by position, supports a single null marker and
silently repairs malformed quotes. Files are therefore read as text, parsed in generated code and joined
to their own header. Large files remain splittable, and no file is collected into a single task.

A file's *feed* is the name of its parent folder, and its header is its first non-empty line. If the
header has an unclosed quote, all the file's non-empty lines are rejected. Files whose names start with
``_`` or ``.`` are skipped; producers use these prefixes for files that are still being written.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    col,
    count,
    expr,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.streaming import DataStreamReader

from riskweave import workspace
from riskweave.functions import csv_text, names
from riskweave.functions.csv_text import DELIVERY_DIALECT, Dialect
from riskweave.functions.names import Field, text_literal
from riskweave.operators.joins import broadcast_if_small, collect_at_most

CATALOG_COLUMNS_SETTING = "spark.riskweave.maxCatalogColumns"
DEFAULT_CATALOG_COLUMNS = 100_000


def read_lines(
    reader: DataFrameReader | DataStreamReader,
    path: str | list[str],
    line_end: str | None = "\n",
) -> DataFrame:
    """Read the lines of all files under ``path``, each with its file path and split offset.

    If ``line_end`` is None, a lone carriage return also terminates a line.
    """
    return (
        reader.option("recursiveFileLookup", "true")
        .text(path, lineSep=line_end)
        .selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS split_start",
            "IF(endswith(value, chr(13)), left(value, length(value) - 1), value) AS line_text",
        )
    )


def _path_segment_sql(position: int) -> str:
    return f"url_decode(replace(split_part(path, '/', {position}), '+', '%2B'))"


class CsvFiles:
    """A set of CSV files. Only headers are materialized; each query rereads the lines and parses what it needs."""

    def __init__(self, lines: DataFrame, dialect: Dialect = DELIVERY_DIALECT):
        self._dialect, self._lines = dialect, lines
        # Within a split, the generated ID increases in line order.
        indexed = lines.withColumn(
            "place", struct("split_start", monotonically_increasing_id().alias("id"))
        )
        first_lines = indexed.groupBy("path").agg(
            expr("min(IF(line_text = '', NULL, struct(place, line_text))) AS first"),
            F.min("place").alias("top"),
        )
        self.headers = broadcast_if_small(
            first_lines.where("first IS NOT NULL").selectExpr(
                "path",
                f"{_path_segment_sql(-2)} AS feed",
                f"{_path_segment_sql(-1)} AS file_name",
                "monotonically_increasing_id() AS header_id",
                "first.line_text AS header_text",
                f"{csv_text.split_fields('first.line_text')} AS header",
                "first.place.id - top.id AS n_lines_above",
            )
        )
        # Duplicates of the header count as data. All matching lines are filtered out, then all but one added back.
        header_matches = lines.join(self.headers, "path").where(
            "line_text = header_text AND header IS NOT NULL"
        )
        duplicate_counts = (
            header_matches.groupBy("path", "line_text").count().where("count > 1")
        )
        duplicate_lines = duplicate_counts.selectExpr(
            "path", "line_text", "explode(sequence(2, count))"
        )
        self._repeats = workspace.materialize(
            duplicate_lines.select("path", "line_text")
        )

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str | list[str],
        dialect: Dialect = DELIVERY_DIALECT,
    ) -> CsvFiles:
        return cls(read_lines(spark.read, path), dialect)

    def _classified(self, headers: DataFrame) -> DataFrame:
        """Return each non-header line with its ``status`` and ``fields`` (parsed only when used)."""
        joined_lines = self._lines.select("path", "line_text").join(headers, "path")
        duplicate_lines = self._repeats.join(headers, "path")
        return (
            joined_lines.where("line_text != header_text OR header IS NULL")
            .union(duplicate_lines)
            .selectExpr(
                "*",
                f"CASE WHEN line_text = '' THEN 'empty' WHEN {csv_text.count_fields('line_text')}"
                " <= array_size(header) THEN 'accepted' ELSE 'rejected' END AS status",
                f"{csv_text.split_fields('line_text')} AS fields",
            )
        )

    def rejected(self) -> DataFrame:
        """Return lines that have an unclosed quote, more fields than their header, or no valid header."""
        reason = (
            "CASE WHEN header IS NULL THEN 'unclosed quote in the header'"
            " WHEN fields IS NULL THEN 'unclosed quote' ELSE 'too many fields' END AS reason"
        )
        lines = self._classified(self.headers).where("status = 'rejected'")
        return lines.selectExpr("feed", "file_name", reason, "line_text")

    def ledger(self) -> DataFrame:
        """Return per-file counts of accepted, rejected and empty lines, and of missing values."""
        n_present = (
            f"size(filter(fields, field -> {self._dialect.is_present('field')}))"
        )
        counts = (
            self._classified(self.headers)
            .groupBy("header_id")
            .agg(
                *(
                    expr(f"count_if(status = '{s}') AS n_{s}")
                    for s in ("accepted", "rejected")
                ),
                expr("count_if(status = 'empty') - max(n_lines_above) AS n_empty"),
                expr(
                    f"sum(IF(status = 'accepted', size(header) - {n_present}, 0)) AS n_missing_fields"
                ),
            )
        )
        files = self.headers.select("header_id", "feed", "file_name")
        return files.join(counts, "header_id", "left").drop("header_id").fillna(0)

    def columns(self) -> DataFrame:
        """Return each feed's column names with their minimum ``position`` across headers."""
        return (
            self.headers.selectExpr(
                "feed", "posexplode(header) AS (position, column_name)"
            )
            .groupBy("feed", "column_name")
            .agg(F.min("position").alias("position"))
        )

    def catalog(self) -> DataFrame:
        """Return ``columns`` with data types inferred from all values, plus the feed's line counts."""
        lines = self._classified(self.headers)
        feed_counts = lines.groupBy("feed").agg(
            expr("count_if(status = 'accepted') AS n_rows"),
            expr("count_if(status = 'rejected') AS n_rejected"),
        )
        # Pre-aggregate by file and position so that column names are looked up once per file.
        column_stats = (
            lines.where("status = 'accepted'")
            .selectExpr("header_id", "posexplode(fields) AS (position, field)")
            .where(self._dialect.is_present("field"))
            .groupBy("header_id", "position")
            .agg(
                count("*").alias("n"),
                expr(f"bit_and({self._dialect.fitting_types('field')}) AS types"),
            )
            .join(self.headers, "header_id")
            .where("array_position(header, header[position]) = position + 1")
            .groupBy("feed", expr("header[position] AS column_name"))
            .agg(F.sum("n").alias("n_present"), bit_and("types").alias("types"))
        )
        return (
            self.columns()
            .join(column_stats, ["feed", "column_name"], "left")
            .join(feed_counts, "feed", "left")
            .fillna(0, ["n_rows", "n_rejected"])
            .selectExpr(
                "feed",
                "column_name",
                "position",
                f"{csv_text.narrowest_type('types')} AS data_type",
                "n_rows",
                "n_rows - coalesce(n_present, 0) AS n_missing",
                "n_rejected",
            )
        )

    def table(self, types: Mapping[str, str], feed: str | None = None) -> DataFrame:
        """Return the accepted lines as ``path``, ``file_name`` and the columns in ``types``.

        Each column resolves to the first header field with exactly its name, and is null if the file
        lacks it or the line has too few fields. Names that would be ambiguous in Spark get a suffix.
        """
        headers = (
            self.headers if feed is None else self.headers.where(col("feed") == feed)
        )
        positions = (
            f"int(array_position(header, {text_literal(name)})) - 1 AS _position_{index}"
            for index, name in enumerate(types)
        )
        metadata_cols = ["path", "file_name"]
        raw_df = (
            self._classified(headers.selectExpr("*", *positions))
            .where("status = 'accepted'")
            .selectExpr(
                *metadata_cols,
                *(
                    f"get(fields, _position_{i}) AS _field_{i}"
                    for i in range(len(types))
                ),
            )
        )
        unique_names = names.make_unique_names(
            (name or "unnamed" for name in types), reserved=metadata_cols
        )
        fields = [
            Field(
                unique_names[index],
                self._dialect.convert(f"_field_{index}", data_type),
                name,
            )
            for index, (name, data_type) in enumerate(types.items())
        ]
        return names.project(
            raw_df, [*names.passthrough_fields(metadata_cols), *fields]
        )


def get_types_by_feed(catalog: DataFrame) -> dict[str, dict[str, str]]:
    """Return the ``data_type`` of every catalog column, grouped by feed and in header order."""
    limit = int(
        catalog.sparkSession.conf.get(
            CATALOG_COLUMNS_SETTING, str(DEFAULT_CATALOG_COLUMNS)
        )
    )
    rows = collect_at_most(
        catalog, limit, f"columns in the CSV headers; see {CATALOG_COLUMNS_SETTING}"
    )
    types = defaultdict(dict)
    for row in sorted(rows, key=lambda row: (row.position, row.column_name)):
        types[row.feed][row.column_name] = row.data_type
    return dict(types)
