"""SQL expressions that parse delivered CSV lines and cast their fields.

Fields are comma-delimited. A double quote opens a quoted section only at the start of a field and is
literal elsewhere; inside a quoted section, a doubled quote is an escaped quote. The patterns use
possessive quantifiers to avoid backtracking and stack overflows on long fields.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from riskweave.functions.names import text_literal
from riskweave.functions.values import finite_or_null

# Missing-value tokens used in deliveries, and additional ones written by numeric tools.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
)
TOOL_MISSING_TOKENS = (
    "-NaN",
    "-nan",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# One bit per inferable type, narrowest first.
TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4}

_FIELD = r'(?:"((?:[^"]++|"")*+)"|(?!"))([^,]*+)'
_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
# Scans from quote to quote: a mid-field quote is literal, any other opens a quoted section that must close.
_OUTSIDE_QUOTES = rf'[^"]*+(?:(?:(?<=[^,])"|"{_INSIDE_QUOTES}")[^"]*+)*+'
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
# Common formats guaranteed to be castable to at least the types in each ``TYPE_BITS`` mask.
_SAFE_CAST_PATTERNS = {
    TYPE_BITS["bigint"] | TYPE_BITS["double"]: "-?+[0-9]{1,18}+",
    TYPE_BITS["double"]: r"-?+[0-9]++\.?+[0-9]*+(?:[eE][+-]?+[0-9]++)?+",
    TYPE_BITS["boolean"]: "(?i:true|false)",
}


def _has_quoted_field(line: str) -> str:
    """Return SQL that checks whether any field in the line starts with a quote."""
    return f"""(startswith({line}, '"') OR contains({line}, ',"'))"""


def ends_outside_quotes(line: str) -> str:
    """Return SQL that checks whether the line ends outside quotes."""
    return rf"(NOT {_has_quoted_field(line)} OR {line} RLIKE r'\A{_OUTSIDE_QUOTES}\z')"


def closes_open_quote(line: str) -> str:
    """Return SQL that checks whether a line starting inside quotes ends outside them."""
    return rf"""(contains({line}, '"') AND {line} RLIKE r'\A{_INSIDE_QUOTES}"{_OUTSIDE_QUOTES}\z')"""


def split_fields(line: str) -> str:
    """Return SQL for the array of unquoted fields: empty for an empty line, null for an unclosed quote."""
    quoted, unquoted = (
        f"regexp_extract_all({line} || ',', r'{_FIELD},', {group})" for group in (1, 2)
    )
    fields = f"""zip_with({quoted}, {unquoted}, (inside, after) -> replace(inside, '""', '"') || after)"""
    return (
        f"""CASE WHEN {line} = '' THEN array() WHEN NOT contains({line}, '"') THEN split({line}, ',')"""
        f" WHEN {ends_outside_quotes(line)} THEN {fields} END"
    )


def count_fields(line: str) -> str:
    """Return SQL that counts a non-empty line's fields without splitting it; null for an unclosed quote."""
    comma_count = f"octet_length({line}) - octet_length(replace({line}, ','))"
    return (
        f"CASE WHEN NOT {_has_quoted_field(line)} THEN {comma_count} + 1"
        f" WHEN {ends_outside_quotes(line)} THEN regexp_count({line} || ',', r'{_FIELD},') END"
    )


@dataclass(frozen=True)
class Dialect:
    """The missing-value tokens and infinity pattern used by a CSV source."""

    missing: Sequence[str] = MISSING_TOKENS
    infinity: str = "-?inf"

    def is_present(self, field: str) -> str:
        return f"{field} NOT IN ({', '.join(map(text_literal, self.missing))})"

    def convert(self, field: str, data_type: str) -> str:
        """Return SQL that casts a field to bigint, double, finite (a double), boolean or string; null if invalid."""
        double_sql = f"IF({self._is_number(field)}, try_cast({field} AS DOUBLE), NULL)"
        return {
            "bigint": f"IF({field} RLIKE r'{_INTEGER}', try_cast({field} AS BIGINT), NULL)",
            "double": double_sql,
            "finite": finite_or_null(double_sql),
            "boolean": f"CASE lower({field}) WHEN 'true' THEN true WHEN 'false' THEN false END",
            "string": f"IF({self.is_present(field)}, {field}, NULL)",
        }[data_type]

    def fitting_types(self, field: str) -> str:
        """Return SQL for the ``TYPE_BITS`` mask of all types compatible with a non-missing field."""
        return (
            f"CASE WHEN {self.convert(field, 'bigint')} IS NOT NULL"
            f" THEN {TYPE_BITS['bigint'] | TYPE_BITS['double']}"
            f" WHEN {self._is_number(field)} THEN {TYPE_BITS['double']}"
            f" WHEN {self.convert(field, 'boolean')} IS NOT NULL THEN {TYPE_BITS['boolean']} ELSE 0 END"
        )

    def surely_fit(self, bits: Mapping[str, int | None]) -> str:
        """Return a cheap row-level SQL check, true only if each field fits every type in its ``bits`` mask.

        A field whose mask is None must be missing.
        """
        candidate_masks = {field: mask for field, mask in bits.items() if mask != 0}
        missing = "|".join(rf"\Q{token}\E" for token in self.missing)
        patterns = (
            f"{_SAFE_CAST_PATTERNS[mask]}|{missing}" if mask else missing
            for mask in candidate_masks.values()
        )
        row_pattern = rf"\A(?:{'),(?:'.join(patterns)})\z"
        concat_args = ", ',', ".join(
            f"coalesce({field}, '')" for field in candidate_masks
        )
        return f"concat({concat_args}) RLIKE {text_literal(row_pattern)}"

    def _is_number(self, field: str) -> str:
        return rf"{field} RLIKE r'\A *+(?:{_DECIMAL}|{self.infinity}) *+\z'"


DELIVERY_DIALECT = Dialect()
# Tables exported by pandas, DuckDB, Spark or a spreadsheet.
EXPORT_DIALECT = Dialect(
    (*MISSING_TOKENS, *TOOL_MISSING_TOKENS), "[+-]?(?i:inf|infinity)"
)


def narrowest_type(bits: str) -> str:
    """Return SQL for the name of the narrowest type in the ``bits`` mask; double for an all-null column."""
    cases = " ".join(
        f"WHEN {bits} & {bit} > 0 THEN '{name}'" for name, bit in TYPE_BITS.items()
    )
    return f"CASE WHEN {bits} IS NULL THEN 'double' {cases} ELSE 'string' END"
