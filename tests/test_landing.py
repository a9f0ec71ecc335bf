"""Tests for listing, restoring and reading landing files. All test data, valid or malformed, is synthetic."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, isnotnull

from tallyhouse.feeds import ACCOUNTS, SECURITIES, TRADES
from tallyhouse.functions.dates import timestamp
from tallyhouse.functions.parsing import normalize_null_tokens
from tallyhouse.plans.loads.landing import audited_bronze_load, landing_load_summary
from tallyhouse.sources.archive import add_file_row_numbers, restore_landing_files
from tallyhouse.sources.csv_files import read_landing_csv
from tallyhouse.sources.csv_records import UNCLOSED_QUOTE, parse_typed, split_fields
from tallyhouse.sources.files import Folder
from tallyhouse.sources.history import LANDING_RECORD_COLUMNS
from tallyhouse.sources.landing import (
    get_delivered_files,
    list_landing_files,
    find_new_files,
)
from tests.builders import (
    make_dataframe,
    write_landing_file,
    record,
    values,
    write_data,
)
from tests.plan_checks import physical_plan

FIELD_COUNT = len(ACCOUNTS.fields)
LANDED_AT = datetime(2024, 3, 10, 2, 30, 1)


def random_records(count):
    """Yield random CSV records in every supported quoting and padding style, with their expected field values."""
    rng = random.Random(4)
    for _ in range(count):
        fields = [
            "id",
            *(
                "".join(rng.choices('ab,"\n \\é#', k=rng.randrange(5)))
                for _ in range(rng.randrange(FIELD_COUNT + 2))
            ),
        ]
        cells = []
        for text in fields:
            must_quote = text != text.strip() or set(text) & set(',"\n')
            cell = (
                '"' + text.replace('"', '""') + '"'
                if must_quote or rng.random() < 0.2
                else text
            )
            cells.append(rng.choice(["", "", " "]) + cell + rng.choice(["", "", " \t"]))
        yield ",".join(cells), tuple(
            text or None for text in (fields + [""] * FIELD_COUNT)[:FIELD_COUNT]
        )


def make_landing_records(spark, lines_by_path):
    rows = [
        {
            "relative_path": path,
            "record_no": number,
            "last_modified": LANDED_AT,
            "record_text": line,
        }
        for path, lines in lines_by_path.items()
        for number, line in enumerate(lines)
    ]
    return make_dataframe(spark, LANDING_RECORD_COLUMNS, rows)


def read(spark, landing_dir, feed, **options):
    files = get_delivered_files(list_landing_files(spark, landing_dir)).select(
        "relative_path", "pieces"
    )
    return read_landing_csv(files, feed, **options)


def collect_field_texts(raw_df):
    return values(
        raw_df.withColumns(
            {name: normalize_null_tokens(name) for name in ACCOUNTS.fields}
        ),
        "file_row_number",
        *ACCOUNTS.fields,
    )


@pytest.fixture(params=["in place", "whole", "in blocks", "in pieces"])
def read_lines(request, spark, tmp_path, configure, scattered):
    """Return a CSV reader for one of four read modes: archived records, whole file, input splits or part files."""

    def read_records(lines):
        records = make_landing_records(spark, {"Accounts/a.csv": lines})
        if request.param == "in place":
            return split_fields(add_file_row_numbers(records), ACCOUNTS)
        if request.param == "in pieces":
            restore_landing_files(records, tmp_path)
            assert len(list(tmp_path.rglob("part-*"))) > 1
        else:
            write_file(tmp_path, "\n".join(lines).encode())
        if request.param != "whole":
            configure(
                {
                    "spark.sql.files.maxPartitionBytes": str(
                        max(len("".join(lines)) // 40, 9)
                    )
                }
            )
        return read(spark, tmp_path, ACCOUNTS)

    return read_records


def write_file(landing_dir, content):
    (landing_dir / "Accounts").mkdir()
    (landing_dir / "Accounts/a.csv").write_bytes(content)


def test_all_read_modes_return_the_same_records(read_lines):
    lines, expected = zip(*random_records(400))
    raw_df = read_lines(
        ["", '"head\ner",x', *lines[:50], "  ", "\t", "\x1a", *lines[50:], ""]
    )
    expected = [
        *expected[:50],
        (None,) * FIELD_COUNT,
        (None,) * FIELD_COUNT,
        *expected[50:],
    ]
    assert collect_field_texts(raw_df) == [
        (number, *fields) for number, fields in enumerate(expected, start=1)
    ]


def test_only_empty_and_space_only_lines_are_skipped(read_lines):
    raw_df = read_lines([" ", "header", "a", "\t", "", "\x1a", "\x00", "  ", '"b"', ""])
    assert values(raw_df, "file_row_number", "account_id") == [
        (1, "a"),
        (2, None),
        (3, None),
        (4, None),
        (5, "b"),
    ]


def test_unclosed_quote_fails_only_its_own_record(read_lines):
    lines = [
        "id,owner",
        '1,"open',
        "2,fine",
        "",
        '3,"quoted"',
        '4,"open',
        '5,"two\nlines"',
        '6,"open',
        "7,last",
    ]
    parsed_df = parse_typed(read_lines(lines), ACCOUNTS)
    assert values(
        parsed_df, "file_row_number", "account_id", "error_field", "error_value"
    ) == [
        (
            number,
            str(number),
            *(
                (UNCLOSED_QUOTE, f'{number},"open')
                if number in (1, 4, 6)
                else (None, None)
            ),
        )
        for number in range(1, 8)
    ]


def test_quote_closed_beyond_max_record_lines_does_not_merge_lines(spark, tmp_path):
    write_file(tmp_path, b'id,owner\n1,"a\nb\nc"\n2,"open\n3\n4\n5,12"\n')
    assert values(
        read(spark, tmp_path, ACCOUNTS, max_record_lines=3), "account_id"
    ) == list("12345")


def test_single_line_records_are_numbered_without_shuffle(spark, tmp_path):
    write_file(tmp_path, b'id,owner\n1,"a, b"\n\n2,c\n')
    assert "Exchange hashpartitioning" not in physical_plan(
        read(spark, tmp_path, ACCOUNTS)
    )


@pytest.mark.parametrize("block_bytes", ["9", "128m"])
def test_unescaped_quotes_and_crlf_do_not_corrupt_other_records(
    spark, tmp_path, configure, block_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    write_file(
        tmp_path, b'id,owner\r\n1,O"Test\r\n2,"two\r\nlines"\r\n\r\n3,12"\r\n4,last'
    )
    actual = values(read(spark, tmp_path, ACCOUNTS), "file_row_number", "customer_id")
    assert actual == [(1, 'O"Test'), (2, "two\r\nlines"), (3, '12"'), (4, "last")]


def test_bronze_audit_log_matches_load_summary_for_malformed_records(spark, tmp_path):
    lines = ["header", "T1,A1", "\t", 'T2,"open', "T3,A1,S1,never", "T4,A1"]
    data_dir = write_data(
        tmp_path,
        landing_records=[
            row.asDict()
            for row in make_landing_records(spark, {"Trades/t.csv": lines}).collect()
        ],
    )
    audit_rows = values(
        audited_bronze_load(spark, data_dir),
        "rows_inserted",
        "rows_failed",
        "error_message",
    )
    assert audit_rows == values(
        landing_load_summary(spark, data_dir),
        "rows_loaded",
        "rows_failed",
        "first_errors",
    )
    assert audit_rows == [(3, 2, UNCLOSED_QUOTE)]


def test_restore_uses_one_rename_regardless_of_file_count(spark, tmp_path, monkeypatch):
    renames, original_move_in = [], Folder.move_in
    monkeypatch.setattr(
        Folder, "move_in", lambda *args: renames.append(original_move_in(*args))
    )
    restore_landing_files(
        make_landing_records(
            spark, {f"Accounts/{number}.csv": ["id"] for number in range(100)}
        ),
        tmp_path,
    )
    assert (
        len(renames) == 1
        and get_delivered_files(list_landing_files(spark, tmp_path)).count() == 100
    )


def test_special_paths_round_trip_without_escaping_landing_directory(spark, tmp_path):
    names = [
        "_a.csv",
        ".b/c.csv",
        "../../up.csv",
        "d//e.csv",
        "f [1]*{x}.csv",
        "g+%20:é.csv",
        "h.csv.gz",
        "i.parts/0",
    ]
    paths = sorted(f"Accounts/{name}" for name in [*names, "long" * 200])
    landing_dir = tmp_path / "deep/landing"
    assert restore_landing_files(
        make_landing_records(spark, {path: ["id", path] for path in paths}), landing_dir
    ) == [LANDED_AT.date()]
    assert values(
        read(spark, landing_dir, ACCOUNTS), "relative_path", "account_id"
    ) == list(zip(paths, paths))
    assert (
        list_landing_files(spark, landing_dir)
        .filter(col("last_modified") != timestamp(LANDED_AT))
        .isEmpty()
    )
    assert [path.name for path in landing_dir.parent.iterdir()] == ["landing"]


def test_parser_tolerates_invalid_maturity_date_and_reports_other_invalid_fields(
    spark, tmp_path
):
    overrides = [
        {"maturity_date": "open"},
        {"coupon_rate": "n/a", "updated_at": "today"},
        {"created_at": "NULL"},
    ]
    write_landing_file(
        tmp_path,
        SECURITIES,
        "s.csv",
        LANDED_AT,
        *(record(SECURITIES, **override) for override in overrides),
    )
    parsed_df = parse_typed(read(spark, tmp_path, SECURITIES), SECURITIES).withColumn(
        "hashed", isnotnull("record_hash")
    )
    assert values(
        parsed_df,
        "file_row_number",
        "error_field",
        "error_value",
        "bad_fields",
        "hashed",
    ) == [
        (1, None, None, 0, True),
        (2, "coupon_rate", "n/a", 2, True),
        (3, None, None, 0, False),
    ]


def test_find_new_files_returns_earliest_delivery_of_each_unloaded_file_name(
    spark, tmp_path
):
    for name, day in [("z/a.csv", 1), ("a.csv", 2), ("b.csv", 2), ("c.csv", 3)]:
        write_landing_file(tmp_path, TRADES, name, date(2024, 3, day))
    files = get_delivered_files(list_landing_files(spark, tmp_path))
    loaded_files = make_dataframe(
        spark,
        {"feed": "string", "source_file_name": "string"},
        [{"feed": "trade_feed", "source_file_name": "b.csv"}],
    )
    assert values(find_new_files(files, loaded_files), "relative_path") == [
        "Trades/c.csv",
        "Trades/z/a.csv",
    ]
    assert values(
        find_new_files(files, loaded_files, timestamp(datetime(2024, 3, 1, 22))),
        "relative_path",
    ) == ["Trades/c.csv"]
