"""Feature matrices that store hundreds of numeric features in arrays instead of separate columns.

Chained joins copy every column at each step, and Spark disables whole-stage code generation above
100 columns. Packing a feature block into ``array<float>`` makes it a single field of half the
size. Features are unpacked into columns only when a wide table is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from riskweave import workspace
from riskweave.functions.names import (
    Field,
    project,
    quoted,
    safe_name,
    passthrough_fields,
    make_unique_names,
)
from riskweave.functions.values import finite_or_null
from riskweave.operators.joins import create_local_table
from riskweave.operators.reshape import explode_cells

FEATURES = "features"


@dataclass(frozen=True)
class FeatureMatrix:
    """The ``keys`` and single-precision features of each row in ``source``. Features are finite or null.

    ``parts`` are SQL array expressions over ``source`` that concatenate to the feature vector. Each
    feature has a column name in ``names`` and an unsanitized label in ``labels``.
    """

    source: DataFrame
    keys: Sequence[str]
    parts: Sequence[str]
    names: Sequence[str]
    labels: Sequence[str]

    @classmethod
    def of(
        cls, source_df: DataFrame, keys: Sequence[str], fields: Sequence[Field]
    ) -> FeatureMatrix:
        """Build a matrix from numeric or boolean ``fields`` cast to float. Non-finite values become null."""
        array_sql = _float_array_sql(f"FLOAT({field.sql})" for field in fields)
        # Checking each field separately would generate a method too large for the JIT compiler.
        features_sql = f"transform({array_sql}, cell -> {finite_or_null('cell')})"
        labels = [field.label or field.name for field in fields]
        return cls(
            source_df, keys, [features_sql], [field.name for field in fields], labels
        )

    @classmethod
    def from_packed(cls, packed_df: DataFrame) -> FeatureMatrix:
        """Rebuild a matrix from the output of ``packed``, including after a Parquet round trip."""
        metadata = packed_df.schema[FEATURES].metadata
        keys = [column for column in packed_df.columns if column != FEATURES]
        return cls(packed_df, keys, [FEATURES], metadata["names"], metadata["labels"])

    def packed(self) -> DataFrame:
        """Return the keys and a ``features`` array column with names and labels in its metadata."""
        metadata = {"names": list(self.names), "labels": list(self.labels)}
        features = expr(self._all_parts).alias(FEATURES, metadata=metadata)
        return self.source.select(*map(quoted, self.keys), features)

    def wide(self) -> DataFrame:
        """Return the keys and one column per feature."""
        fields = [
            Field(name, f"get({FEATURES}, {position})", label)
            for position, (name, label) in enumerate(zip(self.names, self.labels))
        ]
        return project(self.packed(), [*passthrough_fields(self.keys), *fields])

    def long(self) -> DataFrame:
        """Unpivot to ``(keys, feature, value)`` rows, keeping nulls. ``feature`` holds the label."""
        return explode_cells(self.source, self.keys, self._all_parts, self.labels)

    def layout(self, leading: Sequence[str] = ()) -> DataFrame:
        """Return the 1-based ``position``, ``raw_name`` and ``safe_name`` of ``leading`` and the features."""
        columns = zip([*leading, *self.labels], [*leading, *self.names])
        rows = [(position, *column) for position, column in enumerate(columns, start=1)]
        return create_local_table(
            self.source.sparkSession,
            rows,
            "position int, raw_name string, safe_name string",
        )

    def join(self, blocks: Iterable[FeatureMatrix]) -> FeatureMatrix:
        """Left join feature blocks with one row per key. Unmatched keys get nulls for that block."""
        joined_df = self.source
        parts = [*self.parts]
        names = [*self.names]
        labels = [*self.labels]
        for block in blocks:
            block_col = f"_block_{len(parts)}"
            block_df = block.source.selectExpr(
                *map(quoted, block.keys), f"{block._all_parts} AS {block_col}"
            )
            # Spark's size estimate assumes one element per array, so it would broadcast oversized blocks.
            joined_df = joined_df.join(block_df.hint("merge"), list(block.keys), "left")
            parts.append(
                f"coalesce({block_col}, array_repeat(FLOAT(NULL), {len(block.names)}))"
            )
            names += block.names
            labels += block.labels
        return FeatureMatrix(joined_df, self.keys, parts, names, labels)

    def where(self, condition: Column | str) -> FeatureMatrix:
        return replace(self, source=self.source.where(condition))

    def without_key(self, key: str) -> FeatureMatrix:
        return replace(self, keys=[column for column in self.keys if column != key])

    def with_safe_names(self) -> FeatureMatrix:
        """Sanitize feature names to letters, digits and single underscores, and make them unique ignoring case."""
        return replace(
            self,
            names=make_unique_names(map(safe_name, self.labels), reserved=self.keys),
        )

    def select(self, names: Sequence[str]) -> FeatureMatrix:
        """Select the features in ``names``, in that order. Missing features are filled with null."""
        if list(names) == list(self.names):
            return self
        index_by_name = {name: index for index, name in enumerate(self.names)}
        features_sql = _float_array_sql(
            f"get({FEATURES}, {index_by_name.get(name, -1)})" for name in names
        )
        labels = [
            self.labels[index_by_name[name]] if name in index_by_name else name
            for name in names
        ]
        return FeatureMatrix(self.packed(), self.keys, [features_sql], names, labels)

    def materialize(self) -> FeatureMatrix:
        return FeatureMatrix.from_packed(workspace.materialize(self.packed()))

    @property
    def _all_parts(self) -> str:
        return (
            self.parts[0]
            if len(self.parts) == 1
            else f"concat({', '.join(self.parts)})"
        )


def _float_array_sql(element_exprs: Iterable[str]) -> str:
    elements_sql = ", ".join(element_exprs)
    return f"array({elements_sql})" if elements_sql else "CAST(array() AS ARRAY<FLOAT>)"
