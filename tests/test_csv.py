import csv
import io
import math
import random

import pytest
from riskweave.functions import csv_text
from riskweave.functions.names import labels
from riskweave.sources import csv_tables
from riskweave.sources.csv_files import CsvFiles
from riskweave.sources.csv_tables import CsvTable
from riskweave.sources.tables import read_table

# Synthetic test data with deliberately malformed lines.
FILES = {
    "loans/a 1+1.csv": [
        "id,amount,note,ok,id,empty",
        ' 1 ,2.5,"x, ""y""",True,junk,NA',
        "",
        '2,inf,"cut of',
        "3,1,a,false,0,,surplus",
        "+4",
        "+4",
    ],
    "loans/b.csv": [
        "note,id,ID",
        "back\\slash,9223372036854775807,99999999999999999999",
        '"NA",None,1',
    ],
    "loans/headless.csv": ["", '"id,cut of', "1,2"],
    "loans/only_header.csv": ["id,late"],
    "other/c.csv": ["", "", "id", "1", "id", " "],
}


def write_files(root, files, line_ending="\n"):
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
    return str(root)


def test_split_fields_round_trips_stdlib_writer_output(spark):
    rng = random.Random(3)
    records = [
        [
            "".join(rng.choices('ab ,"\\é', k=rng.choice([0, 1, 3, 8])))
            for _ in range(rng.randint(2, 5))
        ]
        for _ in range(500)
    ]
    records.append(['long, "quoted" ' * 20_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = spark.createDataFrame(
        [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    assert [
        fields
        for (fields,) in lines_df.selectExpr(csv_text.split_fields("line")).collect()
    ] == records


def standard_fields(line):
    """Parse a line with Python's csv module, returning None if a quoted field continues onto the next line."""
    records = list(csv.reader([line, "next line"]))
    return records[0] if len(records) == 2 else None


def test_quote_handling_matches_stdlib_reader(spark):
    rng = random.Random(4)
    lines = ['1,5" disk,3" tape,7,9', '2,5" disk,Active,7,9']
    lines += ["".join(rng.choices('a ,,""', k=rng.randint(1, 12))) for _ in range(3000)]
    lines_df = spark.createDataFrame([(line,) for line in lines], "line string")
    actual = lines_df.selectExpr(
        csv_text.split_fields("line"), csv_text.count_fields("line")
    ).collect()
    assert actual == [
        (fields, fields and len(fields)) for fields in map(standard_fields, lines)
    ]
    assert actual[0][0] == ["1", '5" disk', '3" tape', "7", "9"]


@pytest.mark.parametrize(
    "data_type, expected",
    [
        ("bigint", [7, None, None, None, None, None, None, None, None]),
        ("double", [7.0, -2.0, 5.0, -math.inf, math.inf, 2.0**63, None, None, None]),
        ("finite", [7.0, -2.0, 5.0, None, None, 2.0**63, None, None, None]),
    ],
)
def test_convert_accepts_only_plain_numeric_literals(spark, data_type, expected):
    fields = [
        " +7 ",
        "-2.0",
        ".5E1",
        "-inf",
        "1e999",
        "9223372036854775808",
        "1d",
        "0x1p3",
        "NaN",
    ]
    fields_df = spark.createDataFrame([(field,) for field in fields], "field string")
    converted_df = fields_df.selectExpr(
        csv_text.DELIVERY_DIALECT.convert("field", data_type)
    )
    assert [value for (value,) in converted_df.collect()] == expected


def test_header_applies_to_all_splits_of_large_file(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "4096")
    root = write_files(
        tmp_path, {"feed/big.csv": ["\ufeffb,a", *(f"x,{i}" for i in range(9000))]}
    )
    df = CsvFiles.read(spark, root).table({"a": "bigint", "absent": "double"})
    assert sorted(df.select("a", "absent").collect()) == [
        (i, None) for i in range(9000)
    ]


def test_known_columns_use_declared_types(spark, tmp_path):
    lines = ["SK_ID_BUREAU,MONTHS_BALANCE,STATUS", "5.0,-1,1", "6.0,junk,0"]
    write_files(tmp_path, {"bureau_balance.csv": lines})
    df = read_table(spark, str(tmp_path), "bureau_balance")
    assert df.dtypes == [
        ("sk_id_bureau", "bigint"),
        ("months_balance", "double"),
        ("status", "string"),
    ]
    assert sorted(df.collect()) == [(5, -1.0, "1"), (6, None, "0")]


def test_read_table_raises_on_malformed_line(spark, tmp_path):
    write_files(tmp_path, {"app_test.csv": ["SK_ID_CURR", "1", "2,surplus"]})
    with pytest.raises(ValueError, match="app_test.csv has a malformed line"):
        read_table(spark, str(tmp_path), "app_test")


def test_read_table_raises_on_missing_table_or_required_column(spark, tmp_path):
    write_files(tmp_path, {"app_train.csv": ["SK_ID_CURR", "1"]})
    with pytest.raises(ValueError, match="app_train lacks required columns: target"):
        read_table(spark, str(tmp_path), "app_train")
    with pytest.raises(FileNotFoundError, match="bureau_cleaned.csv"):
        read_table(spark, str(tmp_path), "bureau")


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multi_file_table_matches_stdlib_reader(spark, tmp_path, setting, ending):
    setting("spark.sql.files.maxPartitionBytes", "512")
    notes = [
        '5" disk',
        '"a,""b""\nc"',
        '"\n\n9,no record,x,y\n"',
        '"\n"',
        " #pad\\ ",
        "NA",
        '""""',
    ]
    files = {
        "plain.csv": ["id,note", *(f'{i},3" tape' for i in range(200)), "7"],
        "blank first.csv": [
            "",
            "note,id,more",
            *(f"{note},{i},1.5" for i in range(40) for note in notes),
            "",
            "x",
        ],
        "empty.csv": [],
    }
    table = CsvTable(
        spark, write_files(tmp_path, files, ending), csv_text.DELIVERY_DIALECT
    )
    assert table.types == {"note": "string", "id": "bigint", "more": "double"}
    records = [
        row
        for lines in files.values()
        for row in csv.DictReader(io.StringIO("\n".join(lines).lstrip()))
    ]
    expected = [
        [None if row.get(name) == "NA" else row.get(name) for name in table.types]
        for row in records
    ]
    actual = [
        [None if value is None else str(value) for value in row]
        for row in table.read().collect()
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(
    "lines, fault",
    [
        (
            ["id,note", '1,"a\nb"', '2,"never closed', "3,c"],
            "a quote that never closes",
        ),
        (["id,note", '1,"a\nb","opened again', '3,""'], "a quote that never closes"),
        (['id,"note', "1,a"], "a quote that never closes"),
        (["id,note", '1,"a\nb",surplus'], "a malformed line"),
    ],
)
def test_corrupt_file_error_includes_file_name(spark, tmp_path, lines, fault):
    root = write_files(tmp_path, {"good.csv": ["id,note", "1,a"], "bad.csv": lines})
    with pytest.raises(ValueError, match=f"bad.csv has {fault}"):
        CsvTable(spark, root, csv_text.DELIVERY_DIALECT)


def test_integer_inference_widens_to_double_on_bigint_overflow(spark):
    expected = {
        **dict.fromkeys(
            ["0", " +7 ", "9" * 18, "0" * 30, str(2**63 - 1), str(-(2**63))], "bigint"
        ),
        **dict.fromkeys(
            ["7.", ".5", "1e3", "inf", "9" * 19, str(2**63), str(-(2**63) - 1)],
            "double",
        ),
        **dict.fromkeys([".", "-", "1.2.3", "1d", "0x10"], "string"),
    }
    inferred_type = csv_text.narrowest_type(
        f"({csv_text.DELIVERY_DIALECT.fitting_types('field')})"
    )
    fields_df = spark.createDataFrame(zip(expected), "field string")
    assert dict(fields_df.selectExpr("field", inferred_type).collect()) == expected


def test_closes_open_quote_matches_stdlib_reader(spark):
    rng = random.Random(5)
    lines = ["".join(rng.choices('a ,,""', k=rng.randint(1, 12))) for _ in range(3000)]
    actual = (
        spark.createDataFrame(zip(lines), "line string")
        .selectExpr(csv_text.closes_open_quote("line"))
        .collect()
    )
    assert actual == [(standard_fields('"' + line) is not None,) for line in lines]


def test_simple_multiline_fields_need_no_extra_scans(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(csv_tables, "_ending_in_quotes")
    root = write_files(tmp_path, {"notes.csv": ["id,note", '1,"a\nb"', "2,c"]})
    assert CsvTable(spark, root, csv_text.DELIVERY_DIALECT).read().collect() == [
        (1, "a\nb"),
        (2, "c"),
    ]


def test_schema_inference_considers_all_rows(spark, tmp_path):
    column_cases = [
        ("1", " +7 ", "bigint"),
        ("1", "2.5", "double"),
        ("1", str(2**63), "double"),
        ("1", '"1,2"', "string"),
        ("2.5", " 3 ", "double"),
        ("2.5", "1e", "string"),
        ("true", "1", "string"),
        ("NA", "4", "bigint"),
        ("", "FALSE", "boolean"),
        ("x", "1", "string"),
    ]
    base_row = [value for value, _, _ in column_cases]
    trailing_rows = [
        [*base_row[:i], value, *base_row[i + 1 :]]
        for i, (_, value, _) in enumerate(column_cases)
    ]
    rows = [
        [f"c{i}" for i in range(len(column_cases))],
        *[base_row] * 3000,
        *trailing_rows,
    ]
    table = CsvTable(
        spark,
        write_files(tmp_path, {"late.csv": map(",".join, rows)}),
        csv_text.DELIVERY_DIALECT,
    )
    assert list(table.types.values()) == [dtype for _, _, dtype in column_cases]


def test_reads_table_with_only_string_columns(spark, tmp_path):
    root = write_files(tmp_path, {"notes.csv": ["note", "a"]})
    assert CsvTable(spark, root, csv_text.EXPORT_DIALECT).read().collect() == [("a",)]
