"""The three feature sets: application columns joined with rollups of the loan history tables.

* ``V1`` (base): bureau accounts and previous applications.
* ``V2`` (all history): every column of all six history tables.
* ``V3`` (behaviour): the base set, plus recent windows, payment behaviour, card utilization and
  bureau delinquency.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskweave import schema
from riskweave.functions import credit, names
from riskweave.operators import reshape
from riskweave.operators.encoding import OrdinalEncoder, one_hot
from riskweave.operators.joins import join_blocks
from riskweave.operators.matrix import FEATURES, FeatureMatrix
from riskweave.operators.rollup import Rollup, recent_rollup, roll_up
from riskweave.operators.vocabulary import Levels, collect_levels, fit_vocabulary
from riskweave.schema import ACCOUNT_ID, APPLICANT_ID, MONTH, SPLIT, TARGET
from riskweave.session import run_concurrently
from riskweave.sources.tables import Tables

# Non-feature columns of a feature table or matrix.
KEY_COLUMNS = (SPLIT, APPLICANT_ID, TARGET)
# Lookback window lengths, in months.
RECENT_WINDOWS = (6, 12)
# Feature name prefix for each history table.
PREFIXES = {
    "bureau": "bureau",
    "prev_applications": "prev",
    "installments": "inst",
    "pos_balance": "pos",
    "card_balance": "cc",
}


def union_applicants(tables: Tables) -> DataFrame:
    """Union the train and test applicants on their shared columns."""
    return reshape.union_splits(
        tables["app_train"], tables["app_test"], APPLICANT_ID, TARGET
    )


def build_payment_rollup(installments: DataFrame) -> Rollup:
    """Build the per-applicant rollup of late payment and underpayment signals."""
    signals = credit.payment_signals()
    payments = installments.withColumns(signals).select(APPLICANT_ID, *signals)
    return Rollup(payments, APPLICANT_ID, {"inst2": None})


def with_delinquency(bureau_balance: DataFrame) -> DataFrame:
    return bureau_balance.withColumn("bb_delinq_flag", credit.delinquency_flag())


def with_utilization(card_balance: DataFrame) -> DataFrame:
    return card_balance.withColumn("utilization", credit.utilization())


def join_monthly_rollup(
    bureau: DataFrame,
    bureau_balance: DataFrame,
    prefix: str,
    levels: Levels | None = None,
) -> DataFrame:
    """Left join bureau accounts to the rollup of their monthly rows. Unmatched accounts get nulls."""
    return join_blocks(
        bureau, [roll_up(bureau_balance, ACCOUNT_ID, prefix, levels)], ACCOUNT_ID
    )


def _build_feature_block(
    history: DataFrame, prefix: str, levels: Levels
) -> FeatureMatrix:
    return Rollup(history, APPLICANT_ID, {prefix: None}, levels).matrix()


def _build_history_blocks(
    tables: Tables, levels: Mapping[str, Levels], *table_names: str
) -> list[FeatureMatrix]:
    return [
        _build_feature_block(tables[name], PREFIXES[name], levels[name])
        for name in table_names
    ]


def _build_base_blocks(
    tables: Tables, levels: Mapping[str, Levels]
) -> list[FeatureMatrix]:
    return _build_history_blocks(tables, levels, "bureau", "prev_applications")


def _build_all_history_blocks(
    tables: Tables, levels: Mapping[str, Levels]
) -> list[FeatureMatrix]:
    bureau_balance = tables["bureau_balance"]
    accounts = join_monthly_rollup(
        tables["bureau"], bureau_balance, "bb", levels["bureau_balance"]
    )
    return [
        _build_feature_block(accounts, "bureau2", levels["bureau"]),
        *_build_history_blocks(
            tables,
            levels,
            "prev_applications",
            "installments",
            "pos_balance",
            "card_balance",
        ),
    ]


def _build_behaviour_blocks(
    tables: Tables, levels: Mapping[str, Levels]
) -> list[FeatureMatrix]:
    def build_recent_block(name: str, history: DataFrame) -> FeatureMatrix:
        return recent_rollup(
            history, APPLICANT_ID, MONTH, PREFIXES[name], RECENT_WINDOWS, levels[name]
        ).matrix()

    bureau_balance = with_delinquency(tables["bureau_balance"])
    accounts = join_monthly_rollup(
        tables["bureau"], bureau_balance, "bb2", levels["bureau_balance"]
    )
    return [
        _with_base_bureau_block(
            _build_feature_block(accounts, "bureau3", levels["bureau"])
        ),
        *_build_history_blocks(tables, levels, "prev_applications"),
        build_payment_rollup(tables["installments"]).matrix(),
        build_recent_block("pos_balance", tables["pos_balance"]),
        build_recent_block("card_balance", with_utilization(tables["card_balance"])),
    ]


def _with_base_bureau_block(extended: FeatureMatrix) -> FeatureMatrix:
    """Add the base bureau features by copying them from the extended block, to avoid recomputing them."""
    base = extended.select(
        [name for name in extended.names if not name.startswith("bureau3__bb2__")]
    )

    def to_base_names(feature_names: Sequence[str]) -> list[str]:
        return [
            feature_name.replace("bureau3", "bureau", 1)
            for feature_name in feature_names
        ]

    return replace(
        base,
        parts=[*base.parts, FEATURES],
        names=[*to_base_names(base.names), *extended.names],
        labels=[*to_base_names(base.labels), *extended.labels],
    )


@dataclass(frozen=True)
class FeatureSet:
    """A feature set definition: its history tables, input columns and aggregation logic."""

    name: str
    histories: Sequence[str]
    make_blocks: Callable[[Tables, Mapping[str, Levels]], list[FeatureMatrix]]
    only_columns: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def tables(self) -> tuple[str, ...]:
        return (*schema.APPLICATION_TABLES, *self.histories)

    def vocabulary(self, tables: Tables) -> DataFrame:
        """The category levels of the histories, which decide the share columns."""
        return fit_vocabulary(self._inputs(tables), exclude=[MONTH])

    def blocks(
        self, tables: Tables, vocabulary: DataFrame | None = None
    ) -> list[FeatureMatrix]:
        """Build the per-applicant rollups, using the category levels in ``vocabulary`` if provided."""
        if vocabulary is None:
            vocabulary = self.vocabulary(tables)
        levels = collect_levels(
            vocabulary.where(col("table_name").isin(*self.histories))
        )
        return self.make_blocks(self._inputs(tables), levels)

    def table(self, tables: Tables) -> FeatureMatrix:
        """Build features for all applicants, passing string columns through unencoded as key columns."""
        applicants = union_applicants(tables)
        keys = [*KEY_COLUMNS, *names.string_columns(applicants, exclude=KEY_COLUMNS)]
        return FeatureMatrix.of(
            applicants, keys, names.get_fields(applicants, keys)
        ).join(self.blocks(tables))

    def ordinal_matrix(self, tables: Tables) -> FeatureMatrix:
        """Build features for all applicants, ordinal-encoding strings with the training set's levels."""
        train = tables["app_train"]
        return self._extend(
            tables,
            lambda: OrdinalEncoder.fit(train).transform(
                union_applicants(tables), KEY_COLUMNS
            ),
        )

    def one_hot_matrix(self, tables: Tables) -> FeatureMatrix:
        """Build features for all applicants, one-hot encoding strings with the levels from both splits."""
        return self._extend(
            tables, lambda: one_hot(union_applicants(tables), KEY_COLUMNS)
        )

    def _extend(
        self, tables: Tables, encode: Callable[[], FeatureMatrix]
    ) -> FeatureMatrix:
        spark = tables["app_train"].sparkSession
        encoded, blocks = run_concurrently(spark, encode, lambda: self.blocks(tables))
        return encoded.join(blocks).with_safe_names()

    def _inputs(self, tables: Tables) -> Tables:
        inputs = {name: tables[name] for name in self.histories}
        for name, columns in self.only_columns.items():
            inputs[name] = schema.require_columns(inputs[name], name, columns).select(
                *columns
            )
        return inputs


_BASE_HISTORIES = ("bureau", "prev_applications")
_ALL_HISTORIES = (*_BASE_HISTORIES, *schema.RAW_TABLES)

V1 = FeatureSet("v1", _BASE_HISTORIES, _build_base_blocks)
V2 = FeatureSet("v2", _ALL_HISTORIES, _build_all_history_blocks)
V3 = FeatureSet("v3", _ALL_HISTORIES, _build_behaviour_blocks, schema.BEHAVIOUR_COLUMNS)
FEATURE_SETS = {feature_set.name: feature_set for feature_set in (V1, V2, V3)}
