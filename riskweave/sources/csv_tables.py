"""Read a table from standard CSV files with headers, without dropping or misaligning values.

Spark's CSV source does the parsing, but on its own it applies one header to all files and silently
ignores malformed quotes and extra fields. A lightweight pre-scan therefore finds each file's header,
checks for malformed lines and detects multiline quoted fields. Only multiline files must be read by
a single task; all others remain splittable. Blank lines are skipped, and short lines are null-padded.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, monotonically_increasing_id, struct

from riskweave.functions import csv_text, names
from riskweave.functions.csv_text import Dialect
from riskweave.functions.names import Field
from riskweave.operators.joins import union_all
from riskweave.sources.csv_files import read_lines

# Sample size for type inference. It affects only performance, not the inferred types.
_INFERENCE_SAMPLE_ROWS = 1000


class CsvTable:
    """A table backed by the CSV files at ``path``. ``types`` maps each column to a type valid for all its values."""

    def __init__(self, spark: SparkSession, path: str, dialect: Dialect):
        self._spark = spark
        self._path = path
        self._dialect = dialect
        file_groups = self._inspect()
        columns = list(
            dict.fromkeys(name for header, _ in file_groups for name in header)
        )
        self._fields = {name: f"_field_{index}" for index, name in enumerate(columns)}
        self._text = union_all(
            self._parse(*layout, files) for layout, files in file_groups.items()
        )
        self.types = dict(zip(columns, self._infer_types()))

    def read(self, types: Mapping[str, str] | None = None) -> DataFrame:
        """Return all rows cast to ``types`` (default: the inferred types). Values that fail to cast become null."""
        fields = []
        columns = names.make_unique_names(name or "unnamed" for name in self.types)
        for column, (name, target_type) in zip(columns, (types or self.types).items()):
            field = self._fields[name]
            direct_cast = (
                f"CAST({self._dialect.convert(field, 'string')} AS {target_type})"
            )
            expr = (
                direct_cast
                if target_type == self.types[name]
                else self._dialect.convert(field, target_type)
            )
            fields.append(Field(column, expr, name))
        return names.project(self._text, fields)

    def _infer_types(self) -> list[str]:
        """Infer types from a sample, then validate all rows, checking only suspect rows field by field."""
        dialect = self._dialect
        fields = list(self._fields.values())
        aggs = [
            f"bit_and(IF({dialect.is_present(field)}, {dialect.fitting_types(field)}, NULL))"
            for field in fields
        ]
        sample_masks = (
            self._text.limit(_INFERENCE_SAMPLE_ROWS).selectExpr(*aggs).first()
        )
        suspect_rows = self._text.where(
            f"_overlong OR NOT ({dialect.surely_fit(dict(zip(fields, sample_masks)))})"
        )
        masks = (
            agg if mask is None else f"(coalesce({agg}, -1) & {mask})"
            for agg, mask in zip(aggs, sample_masks)
        )
        malformed, *types = suspect_rows.selectExpr(
            "any(_overlong)", *map(csv_text.narrowest_type, masks)
        ).first()
        if malformed:
            raise _malformed_line_error(
                self._text.where("_overlong").select("_path", *fields).first()[0]
            )
        return types

    def _inspect(self) -> dict[tuple[tuple[str, ...], bool], list[str]]:
        """Validate the files and group them by header and by whether they have multiline fields."""
        lines = read_lines(self._spark.read, self._path, line_end=None).where(
            "trim(line_text) != ''"
        )
        lines = lines.withColumn(
            "place", struct("split_start", monotonically_increasing_id())
        )
        file_groups = defaultdict(list)
        may_end_in_quotes = False
        # Collecting one row per file is safe: Spark's own file listing already holds an entry for each.
        for path, header, multiline, max_fields, maybe_unclosed in sorted(
            _describe_files(lines).collect()
        ):
            if header is None:
                raise ValueError(
                    f"{path} has a quote that never closes in its header line"
                )
            if not multiline and max_fields > len(header):
                raise _malformed_line_error(path)
            file_groups[tuple(header), multiline].append(path)
            may_end_in_quotes |= bool(maybe_unclosed)
        if not file_groups:
            raise ValueError(f"{self._path} has no header")
        if may_end_in_quotes and (unclosed := _ending_in_quotes(lines).first()):
            raise ValueError(f"{unclosed.path} has a quote that never closes")
        return file_groups

    def _parse(
        self, header: Sequence[str], multiline: bool, files: list[str]
    ) -> DataFrame:
        """Parse files that share a header into string columns aligned to the merged schema of all files."""
        source_cols = [f"_c{position}" for position in range(len(header))]
        # ``_record`` holds the raw text only when a record's field count differs from the header's.
        rows = self._spark.read.csv(
            self._path,
            schema=", ".join(
                f"{column} string" for column in [*source_cols, "_record"]
            ),
            header=True,
            escape='"',
            multiLine=multiline,
            columnNameOfCorruptRecord="_record",
            recursiveFileLookup=True,
        )
        n_fields = csv_text.count_fields(r"regexp_replace(_record, r'\A[\r\n]+', '')")
        return rows.where(col("_metadata.file_path").isin(files)).selectExpr(
            "_metadata.file_path AS _path",
            (
                f"{n_fields} > {len(header)} AS _overlong"
                if multiline
                else "false AS _overlong"
            ),
            *(
                f"{source_cols[header.index(n)] if n in header else 'string(NULL)'} AS {f}"
                for n, f in self._fields.items()
            ),
        )


def _describe_files(lines: DataFrame) -> DataFrame:
    """Return each file's header, whether any line ends inside quotes, and the maximum field count per line.

    A file is guaranteed to end outside quotes if the last line that opens or closes a quote ends outside
    quotes regardless of its starting state. Otherwise the file is flagged as ``unsettled``.

    Spark would sort all lines to aggregate a string. Including ``collect_set`` makes it use hash aggregation.
    """
    return (
        lines.withColumn("n_fields", F.expr(csv_text.count_fields("line_text")))
        .withColumn(
            "opens_or_closes",
            F.expr(f"n_fields IS NULL OR {csv_text.closes_open_quote('line_text')}"),
        )
        .groupBy("path")
        .agg(
            min_by("line_text", "place").alias("first_line"),
            F.expr("array_contains(collect_set(n_fields IS NULL), true) AS spans"),
            F.max("n_fields").alias("widest"),
            F.expr(
                "max_by(n_fields IS NULL, place) FILTER (WHERE opens_or_closes) AS unsettled"
            ),
        )
        .selectExpr(
            "path", csv_text.split_fields("first_line"), "spans", "widest", "unsettled"
        )
    )


def _malformed_line_error(path: str) -> ValueError:
    return ValueError(f"{path} has a malformed line (too many fields)")


def _ending_in_quotes(lines: DataFrame) -> DataFrame:
    """Find files that end inside a quoted field, without scanning any file sequentially.

    Each line either resets the quote state to a fixed value (inside or outside), preserves it or toggles it.
    A file's final state is therefore the state at its last reset, inverted by each subsequent toggle.
    """
    transitions = lines.where(col("line_text").contains('"')).selectExpr(
        "path",
        "place",
        f"NOT ({csv_text.ends_outside_quotes('line_text')}) AS opens",
        f"NOT {csv_text.closes_open_quote('line_text')} AS stays_open",
    )
    last_reset = (
        transitions.where("opens = stays_open")
        .groupBy("path")
        .agg(F.max("place").alias("settled_at"))
    )
    toggles = (
        transitions.where("opens")
        .join(last_reset, "path", "left")
        .where("coalesce(place >= settled_at, true)")
    )
    return toggles.groupBy("path").count().where("count % 2 = 1")
