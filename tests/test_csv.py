"""Tests for CSV ingestion: exact round trips, error messages and type inference.

The malformed files below are synthetic test data.
"""

import csv
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.parsing import parse_value
from shelfcast.plans.ingestion.queries import infer_csv_column_types, load_csv_tables
from shelfcast.sources.csv_files import (
    plain_csv_errors,
    read_csv,
    read_csv_text,
    write_csv,
)
from shelfcast.sources.outputs import Output
from shelfcast.sources.schemas import DELIVERY_TABLES, TABLE_SCHEMAS
from shelfcast.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.plan_checks import get_validated_plan


def empty_as_null(df):
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: F.nullif(name, F.lit("")) for name in string_columns})


def write_header_only_files(data_dir):
    for name in DELIVERY_TABLES:
        (data_dir / f"{name}.csv").write_text(",".join(TABLE_SCHEMAS[name]) + "\n")
    return str(data_dir)


@pytest.fixture
def small_splits(spark):
    conf_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "2k")
    yield
    spark.conf.set(conf_key, original_value)


def test_round_trip_preserves_rows_and_checksums(spark, awkward_dir, tmp_path):
    sources = {name: read_table(spark, awkward_dir, name) for name in DELIVERY_TABLES}
    for name, df in sources.items():
        write_csv(
            df.select(df.columns[::-1]).repartition(2), f"{tmp_path}/csv/{name}.csv"
        )
    checksums = load_csv_tables(spark, f"{tmp_path}/csv", str(tmp_path)).collect()

    output_dir = Output(spark, f"{tmp_path}/tables").current()
    expected = []
    for name, df in sources.items():
        source = empty_as_null(df).toArrow()
        assert_same_rows(
            read_table(spark, output_dir, name).toArrow(), source, tolerance=0
        )
        for column, dtype in df.dtypes:
            non_null = source[column].drop_null().to_pylist()
            n_chars = sum(map(len, non_null)) if dtype == "string" else None
            expected.append(
                (name, column, len(source), len(non_null), len(set(non_null)), n_chars)
            )
    assert sorted(checksums) == sorted(expected)


def test_round_trip_preserves_special_characters_and_null_like_strings(
    spark, table, tmp_path
):
    texts = [
        '"',
        '""',
        '"a"',
        "\\",
        '\\"',
        "a\\",
        ",",
        " ",
        "\t",
        "\r",
        "\n",
        "\r\n",
        "\n\n",
    ]
    texts += [
        "#",
        "null",
        "NA",
        "NaN",
        "\x00",
        "a\x00b",
        "\ufeffa",
        "\u2028",
        ' "a" ',
        '",\n"',
    ]
    texts += ["a \x00,b", '"\x00"', '"""', 'a""b']
    stores_df = table(
        "stores", [(n, text, text, None, None) for n, text in enumerate(texts)]
    )
    text_at_both_ends_df = stores_df.select(
        "city", "store_nbr", "type", "cluster", "state"
    )
    write_csv(text_at_both_ends_df, f"{tmp_path}/stores.csv")
    assert_same_rows(
        read_table(spark, str(tmp_path), "stores").toArrow(), stores_df.toArrow()
    )


def test_accepts_file_name_aliases_crlf_and_extra_columns(spark, tmp_path):
    text = "\ufeffdcoilwtico,note,date\r\n61.5,x,2020-01-02\r\nNaN,,2020-01-03\r\n"
    (tmp_path / "oil.csv").write_bytes(text.encode())
    (tmp_path / "test.csv").write_bytes(
        b"id,date,store_nbr,onpromotion,family\r\n1,,2,3,TEA\r\n"
    )
    prices = read_table(spark, str(tmp_path), "oil_prices").collect()
    assert prices == [(dt.date(2020, 1, 2), 61.5), (dt.date(2020, 1, 3), None)]
    assert read_table(spark, str(tmp_path), "sales_horizon").collect() == [
        (1, None, 2, "TEA", 3)
    ]


def test_large_file_gets_sequential_ids_across_partitions(spark, tmp_path):
    lines = [f'2020-01-02,{n},"TEA, ""GREEN""",1.5e1,0' for n in range(100_000)]
    header = "date,store_nbr,family,sales,onpromotion"
    (tmp_path / "train.csv").write_text("\n".join([header, *lines]))
    assert read_csv_text(spark, f"{tmp_path}/train.csv").rdd.getNumPartitions() > 1
    history_df = read_table(spark, str(tmp_path), "sales_history")
    assert history_df.columns == list(TABLE_SCHEMAS["sales_history"])
    counts_df = history_df.groupBy(
        F.col("id") - F.col("store_nbr"), "family", "sales"
    ).count()
    assert counts_df.collect() == [(0, 'TEA, "GREEN"', 15, 100_000)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_multiline_fields_across_split_boundaries(
    spark, tmp_path, small_splits, line_end
):
    fragments = ['"', "\n", "\r\n", "\n\n", ",", " ", "\\", "#", "é", "\x00", "tea"]
    rng = random.Random(3)
    names = ["".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(500)]
    names[200] = "longer than a split\n" * 300
    with (tmp_path / "train.csv").open("w", newline="", encoding="utf-8-sig") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerows([("date", "store_nbr", "sales", "onpromotion", "family"), ()])
        writer.writerows(
            ("2020-01-02", n, 1.5, "", name) for n, name in enumerate(names)
        )
    assert "FileScan csv" not in get_validated_plan(
        read_csv_text(spark, f"{tmp_path}/train.csv")
    )
    assert sorted(read_table(spark, str(tmp_path), "sales_history").collect()) == [
        (n, dt.date(2020, 1, 2), n, name, 1.5, None) for n, name in enumerate(names)
    ]


def test_unescaped_quotes_do_not_merge_rows(spark, tmp_path, small_splits):
    (tmp_path / "menu.csv").write_text(
        "n,dish\n" + '1,12" pizza\n' * 400 + '2,"a\nb"\n'
    )
    counts_df = read_csv_text(spark, f"{tmp_path}/menu.csv").groupBy("dish").count()
    assert dict(counts_df.collect()) == {'12" pizza': 400, "a\nb": 1}


def test_rejects_extra_field_in_split_multiline_file(spark, tmp_path, small_splits):
    (tmp_path / "menu.csv").write_text("n,dish\n" + '1,"a\nb"\n' * 400 + "2,soup,hot\n")
    with pytest.raises(ValueError, match="2,soup,hot"), plain_csv_errors():
        read_csv_text(spark, f"{tmp_path}/menu.csv").collect()


def test_reads_files_with_mixed_column_order_and_multiline_fields(spark, tmp_path):
    data_dir = tmp_path / "a delivery"
    data_dir.mkdir()
    (data_dir / "1.csv").write_text("n,note\n1,plain\n")
    (data_dir / "2 [late] 100%.csv").write_text('note,n\n"two\nlines",2\n')
    (data_dir / "3.csv").write_text("note,extra,n\nlast,x,3\n")
    (data_dir / "4.csv").write_text("")
    actual = read_csv(spark, str(data_dir), {"n": "int", "note": "string"}).collect()
    assert sorted(actual) == [(1, "plain"), (2, "two\nlines"), (3, "last")]


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("date,price\n", r"lacks the columns \['dcoilwtico'\]"),
        (
            "date,dcoilwtico\n2021-02-30,1.5\n",
            "Malformed date in column date .*: 2021-02-30",
        ),
        (
            "date,dcoilwtico\n2021-02-03,cheap\n",
            "Malformed double in column dcoilwtico .*: cheap",
        ),
        (
            "date,dcoilwtico\n2021-02-03,12d\n",
            "Malformed double in column dcoilwtico .*: 12d",
        ),
        ("", "no header line"),
        ("date,dcoilwtico\n2021-02-03,1,5\n", "oil_prices.csv"),
    ],
)
def test_malformed_input_raises_and_preserves_previous_version(
    spark, tmp_path, text, message
):
    data_dir = write_header_only_files(tmp_path)
    output = Output(spark, f"{tmp_path}/tables")
    load_csv_tables(spark, data_dir, data_dir)
    previous_version = output.current()
    (tmp_path / "oil_prices.csv").write_text(text)
    with pytest.raises(ValueError, match=message):
        load_csv_tables(spark, data_dir, data_dir)
    assert output.current() == previous_version


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="sales_history"):
        load_csv_tables(spark, str(tmp_path))


def test_single_nonconforming_value_widens_inferred_type(spark, tmp_path):
    columns = {
        "nothing": (["", ""], "empty"),
        "flag": (["TRUE", "false"], "boolean"),
        "a.count": (["+7", "-9223372036854775808"], "integer"),
        "too_long": (["7", "9223372036854775808"], "float"),
        "price": ([".5", "1.E-3"], "float"),
        "day": (["2020-02-29", ""], "date"),
        "no_day": (["2020-02-29", "2021-02-29"], "text"),
        "padded": (["1", " 2"], "text"),
        "mixed": (["true", "1"], "text"),
        "endless": (["1.5", "Infinity"], "text"),
    }
    lines = [columns, *zip(*(values for values, _ in columns.values()), strict=True)]
    (tmp_path / "things.csv").write_text(
        "".join(",".join(line) + "\n" for line in lines)
    )
    assert infer_csv_column_types(spark, str(tmp_path)).orderBy(
        "position"
    ).collect() == [
        ("things", name, position, expected_type, "" in values)
        for position, (name, (values, expected_type)) in enumerate(columns.items())
    ]


@pytest.mark.parametrize(
    ("data_type", "values"),
    [
        ("double", {"1E-2": 0.01, "+.5": 0.5, "3f": None, "0x1p3": None, " 1": None}),
        ("int", {"+7": 7, "1.0": None, "7 ": None, "2147483648": None}),
        ("boolean", {"True": True, "FALSE": False, "y": None, "1": None}),
    ],
)
def test_parse_value_enforces_strict_formats(spark, data_type, values):
    df = spark.createDataFrame([(text,) for text in values], "text string")
    assert dict(df.select("text", parse_value(df.text, data_type)).collect()) == values
