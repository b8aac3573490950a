"""Tests for lossless reading and writing of CSV extracts, with and without input splits."""

from collections import Counter
from itertools import product

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tallyard.entities import ENTITIES, LINES, TEXT, Entity
from tallyard.errors import BrokenFileError, data_errors
from tallyard.plans.jobs import export_extracts
from tallyard.sources import csv_reader
from tallyard.sources.csv_reader import read_csv
from tallyard.sources.csv_writer import write_csv
from tallyard.sources.landed_files import read_records
from tallyard.storage.scratch import create_local_df
from tests import plain_csv
from tests.support import row_multiset, query, rows

PAIRS = Entity("pairs", "a", {"a": TEXT, "b": TEXT})

# Synthetic values that deliberately exercise CSV edge cases.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " 007 ",
    '"',
    '""',
    'Кран 1/2"',
    "a,b;c",
    "\\",
    '\\"',
    "#",
    "\t",
]
EDGE_CASE_STRINGS += [
    "x\ny",
    "\n\n",
    "\r",
    "\r\n",
    'one\n"two","three"\nfour,five\n',
    "длинно " * 3000,
]
RECORDS = [(a, b) for a in EDGE_CASE_STRINGS for b in EDGE_CASE_STRINGS]


@pytest.fixture(
    params=[("128m", csv_reader.ONE_TASK_BYTES), ("100k", 0)], ids=["whole", "split"]
)
def read(request, spark, settings, monkeypatch):
    """Return a reader for `PAIRS`, parametrized to use either one task per file or many input splits."""
    split_size, one_task_bytes = request.param
    settings({"spark.sql.files.maxPartitionBytes": split_size})
    monkeypatch.setattr(csv_reader, "ONE_TASK_BYTES", one_task_bytes)

    def read_path(path, **options):
        with data_errors():
            df = read_csv(spark, str(path), PAIRS, **options)
            return Counter(map(tuple, df.collect()))

    return read_path


def read_part_files(folder):
    return [
        path.read_bytes().decode()
        for path in sorted(folder.glob("part-*"))
        if path.stat().st_size
    ]


@pytest.mark.parametrize(
    ("delimiter", "encoding", "end"),
    [
        (",", "utf-8", "\r\n"),
        (";", "windows-1251", "\n"),
        (",", "utf-16", "\r\n"),
        ("|", "shift_jis", "\n"),
    ],
)
def test_values_are_read_by_position_and_unaltered(
    read, tmp_path, delimiter, encoding, end
):
    text = plain_csv.render([("any\nheader",), *RECORDS], delimiter, end)
    (tmp_path / "pairs.csv").write_bytes(text.removesuffix(end).encode(encoding))
    assert read(
        tmp_path / "pairs.csv", delimiter=delimiter, encoding=encoding
    ) == Counter(RECORDS)


def test_skips_header_of_each_file(read, tmp_path):
    for name, content in {
        "mixed": b"a,b\n1,2\r\n3,4\n",
        "header": b"\xef\xbb\xbfa,b\r\n",
        "more": b"a,b\n1,2",
    }.items():
        (tmp_path / name).write_bytes(content)
    assert read(tmp_path) == {("1", "2"): 2, ("3", "4"): 1}


def test_allows_different_headers_and_keeps_rows_matching_a_header(read, tmp_path):
    (tmp_path / "one").write_text("a,b\n1,2\na,b\n")
    (tmp_path / "other").write_text('x,y\n3,"' + "line\n" * 20 + '"\nx,y\na,b\n')
    assert read(tmp_path) == Counter(
        [("1", "2"), ("3", "line\n" * 20), ("x", "y"), ("a", "b"), ("a", "b")]
    )


@pytest.mark.parametrize(
    "other_rows",
    ["", "nul\x00,x\n", "filler,x\n" * 30_000],
    ids=["alone", "NUL", "large"],
)
def test_embedded_quotes_parse_consistently_across_files(
    spark, read, tmp_path, other_rows
):
    values = {
        'OOO "Alfa"': "OOO Alfa",
        'OOO "Alfa, Beta"': "OOO Alfa, Beta",
        '"Alfa" x': "Alfa x",
        '"Alfa" ': "Alfa ",
    }
    content = (
        "a,b\n" + "".join(f"{field},name\n" for field in values) + other_rows
    ).encode()
    (tmp_path / "pairs.csv").write_bytes(content)
    schema = "entity string, delimiter string, encoding string, content binary"
    landed_rows = row_multiset(
        read_records(
            create_local_df(spark, [(PAIRS.name, ",", "utf-8", content)], schema), PAIRS
        )
    )
    assert read(tmp_path / "pairs.csv") == landed_rows
    assert [name for name, kind in landed_rows if kind == "name"] == list(
        values.values()
    )


def test_materializes_only_header_and_multiline_records(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "20k"})
    (tmp_path / "pairs.csv").write_text(
        "a,b\n" + "plain,x\n" * 10_000 + '"two\nlines",x\n' + '"quoted",x\n' * 10_000
    )
    df = read_csv(spark, str(tmp_path / "pairs.csv"), PAIRS)
    assert row_multiset(df.select("a")) == {
        ("plain",): 10_000,
        ("two\nlines",): 1,
        ("quoted",): 10_000,
    }
    materialized_df = spark.read.parquet(
        *(file for file in df.inputFiles() if file.endswith(".parquet"))
    )
    assert sorted(rows(materialized_df.select("line").dropna())) == [
        ('"two',),
        ("a,b",),
        ('lines",x',),
    ]


def test_record_like_lines_in_quoted_field_do_not_materialize_whole_file(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "20k"})
    (tmp_path / "one").write_text(
        "a,b\n" + "plain,x\n" * 10_000 + '"first\ninner,y\nlast",x\ninner,y\n'
    )
    (tmp_path / "other").write_text("c,d\n" + "plain,x\n" * 10_000)
    df = read_csv(spark, str(tmp_path), PAIRS)
    assert row_multiset(df) == {
        ("plain", "x"): 20_000,
        ("first\ninner,y\nlast", "x"): 1,
        ("inner", "y"): 1,
    }
    materialized_files = [file for file in df.inputFiles() if file.endswith(".parquet")]
    assert (
        spark.read.schema("line string").parquet(*materialized_files).dropna().count()
        == 6
    )


def test_quoted_field_with_record_like_lines_can_span_multiple_splits(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "10k"})
    value = "\n".join(f"{i},x" for i in range(6000))
    for name in ("one", "other"):
        (tmp_path / name).write_text(f'a,b\n1,x\n"{value}",{name}\n2,y\n')
    assert row_multiset(read_csv(spark, str(tmp_path), PAIRS)) == {
        ("1", "x"): 2,
        ("2", "y"): 2,
        (value, "one"): 1,
        (value, "other"): 1,
    }


@pytest.mark.parametrize("orders", [["le"], ["be"], ["le", "be"]])
@pytest.mark.parametrize(
    "value", ["plain 😀", "\u0100\u0a05\u0100"], ids=["plain", "false line ends"]
)
def test_utf16_is_read_in_either_byte_order(spark, tmp_path, orders, value):
    for byte_order in orders:
        (tmp_path / byte_order).write_bytes(
            f"\ufeffa,b\r\n{value},\ufeff\r\n".encode(f"utf-16-{byte_order}")
        )
    assert row_multiset(read_csv(spark, str(tmp_path), PAIRS, encoding="utf-16")) == {
        (value, "\ufeff"): len(orders)
    }


# Deliberately corrupted synthetic records.
@pytest.mark.parametrize(
    "tail", [b"1\n", b"1,2,3\n", b'1,"open', b"\r\n1,2\n", b"1,\xff\n"]
)
def test_rejects_malformed_files(read, tmp_path, tail):
    (tmp_path / "pairs.csv").write_bytes(b"a,b\n1,2\n" + tail)
    with pytest.raises(BrokenFileError):
        read(tmp_path / "pairs.csv")


def test_rejects_byte_undefined_in_encoding(read, tmp_path):
    (tmp_path / "pairs.csv").write_bytes(b"a,b\n1,\x98\n")
    with pytest.raises(BrokenFileError, match="not valid windows-1251"):
        read(tmp_path / "pairs.csv", encoding="windows-1251")


def test_rejects_missing_paths_and_invalid_options(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "absent.csv"), PAIRS)
    with pytest.raises(ValueError, match="cannot separate"):
        read_csv(spark, str(tmp_path), PAIRS, delimiter='"')
    with pytest.raises(ValueError, match="does not end its lines"):
        read_csv(spark, str(tmp_path), PAIRS, encoding="cp500")


def test_every_part_file_is_standard_csv_with_header(spark, tmp_path):
    df = create_local_df(spark, RECORDS, PAIRS.raw_schema).repartition(2)
    write_csv(df, str(tmp_path / "out"), PAIRS, records_per_file=50)
    texts = read_part_files(tmp_path / "out")
    assert len(texts) > 2
    assert all(text.startswith("a,b\r\n") and text.endswith("\r\n") for text in texts)
    actual = Counter(record for text in texts for record in plain_csv.parse(text)[1:])
    assert actual == Counter((a or None, b or None) for a, b in RECORDS)


def test_empty_table_overwrites_export_with_header_only(spark, tmp_path):
    for records in (RECORDS, []):
        write_csv(
            create_local_df(spark, records, PAIRS.raw_schema),
            str(tmp_path / "out"),
            PAIRS,
        )
    assert read_part_files(tmp_path / "out") == ["a,b\r\n"]


def test_failed_export_preserves_previous_export(spark, tmp_path):
    path = str(tmp_path / "out")
    df = create_local_df(spark, RECORDS, PAIRS.raw_schema)
    write_csv(df, path, PAIRS)
    previous_export = read_part_files(tmp_path / "out")
    with pytest.raises(Exception, match="source lost"):
        write_csv(
            spark.range(3).selectExpr(
                "string(raise_error('source lost')) AS a", "'' AS b"
            ),
            path,
            PAIRS,
        )
    assert read_part_files(tmp_path / "out") == previous_export
    write_csv(create_local_df(spark, [("1", "2")], PAIRS.raw_schema), path, PAIRS)
    assert row_multiset(read_csv(spark, path, PAIRS)) == Counter([("1", "2")])


def test_export_does_not_overwrite_output_of_another_job(spark, tmp_path):
    path = str(tmp_path / "out")
    spark.range(3).write.parquet(path)
    with pytest.raises(FileExistsError):
        write_csv(create_local_df(spark, RECORDS, PAIRS.raw_schema), path, PAIRS)
    assert spark.read.parquet(path).count() == 3


@pytest.mark.parametrize("target", ["by hand.csv", "."])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "by hand.csv").write_text("a,b\n")
    with pytest.raises(FileExistsError):
        write_csv(
            create_local_df(spark, RECORDS, PAIRS.raw_schema),
            str(tmp_path / target),
            PAIRS,
        )
    assert (tmp_path / "by hand.csv").read_text() == "a,b\n"


@pytest.mark.parametrize(
    "alphabet",
    ['",\n \\#\x01\x85\ufeff\uffffя', '",\n\r\x00я'],
    ids=["usual", "CR and NUL"],
)
def test_round_trip_preserves_short_special_character_strings(
    spark, tmp_path, alphabet
):
    strings = [
        "".join(characters)
        for length in range(5)
        for characters in product(alphabet, repeat=length)
    ]
    records = list(zip([None, *strings], [*strings, None]))
    path = str(tmp_path / "pairs.csv")
    write_csv(
        create_local_df(spark, records, PAIRS.raw_schema), path, PAIRS, quote_empty=True
    )
    assert row_multiset(read_csv(spark, path, PAIRS)) == Counter(records)


values = (
    st.none()
    | st.text('",;\r\n \\#\x00\x01\x85\u2028\ufeff\uffffя😀', max_size=6)
    | st.text(max_size=6)
)


@hypothesis_settings(
    max_examples=4, deadline=None, derandomize=True, phases=["generate"]
)
@given(st.lists(st.tuples(values, values), min_size=200, max_size=300))
def test_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, records):
    path = str(tmp_path_factory.mktemp("trip") / "pairs.csv")
    for encoding in ("utf-8", "utf-16"):
        write_csv(
            create_local_df(spark, records, PAIRS.raw_schema),
            path,
            PAIRS,
            quote_empty=True,
            encoding=encoding,
        )
        assert row_multiset(read_csv(spark, path, PAIRS, encoding=encoding)) == Counter(
            records
        )


def test_export_matches_input_with_empty_strings_as_nulls(spark, odd_dir, tmp_path):
    def get_expected_rows(entity):
        return Counter(
            tuple(value or None for value in row)
            for row in rows(query(odd_dir, f"FROM {entity.name}"))
        )

    assert row_multiset(
        export_extracts(spark, odd_dir, str(tmp_path))
    ) == get_expected_rows(LINES)
    for entity in ENTITIES:
        texts = read_part_files(tmp_path / f"{entity.name}.csv")
        assert Counter(
            record for text in texts for record in plain_csv.parse(text)[1:]
        ) == get_expected_rows(entity)
