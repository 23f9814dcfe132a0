"""Tests for manifests and the CSV readers. All file contents are synthetic."""

import json
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from assayline.session import temporary_settings
from assayline.sources.landing import (
    EXTRA_FIELDS_COLUMN,
    EmptySourceError,
    RegisteredFiles,
    get_small_file_settings,
    read_as_text,
    read_typed,
)
from assayline.sources.manifest import (
    ManifestError,
    Source,
    load_manifest,
    standard_manifest,
    read_default_manifest_text,
)
from tests.awkward_tables import TEXTS
from tests.support import (
    collect_by_key,
    index,
    parse_utc_timestamp,
    collect_single_row,
    get_physical_plan,
    values,
    write_csv,
)

NOTES_SOURCE = Source("notes", "notes.csv", "n INT, text STRING")
INDEX_QUOTES_SOURCE = standard_manifest("market")["index_quotes"]
SHORT_HEADER = "Date,Open,High,Low,Close,P/E,P/B,Div Yield %\n"


@pytest.fixture
def read_indices(spark, frame, tmp_path):
    def write_and_read(files, *registry_rows):
        (tmp_path / "indices").mkdir()
        for name, text in files.items():
            path = tmp_path / "indices" / name
            path.parent.mkdir(exist_ok=True)
            path.write_text(text)
        schema = standard_manifest("market")["index_registry"].schema
        registry_df = frame([row.values() for row in registry_rows], schema)
        registered_files = RegisteredFiles(
            spark, INDEX_QUOTES_SOURCE, str(tmp_path), registry_df
        )
        registered_files.check()
        return registered_files.lines()

    return write_and_read


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [*TEXTS, '"', '\\"', "\r", "a\n\nb", "null", "word " * 50_000]
    write_csv(tmp_path / "notes.csv", ["any", "names"], enumerate(texts))
    lf_only_source = replace(NOTES_SOURCE, carriage_returns=False)
    assert (
        values(read_typed(spark, lf_only_source, str(tmp_path)), "text", "n") == texts
    )


@pytest.mark.parametrize("multi_line", [True, False])
def test_multi_line_setting_controls_file_splitting(spark, tmp_path, multi_line):
    texts = ["", None, " padded ", 'say "hi", twice'] * 2000
    write_csv(tmp_path / "notes.csv", ["n", "text"], enumerate(texts))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "30000"}):
        df = read_typed(
            spark, replace(NOTES_SOURCE, multi_line=multi_line), str(tmp_path)
        )
        assert values(df, "text", "n") == texts
        assert (df.rdd.getNumPartitions() == 1) == multi_line


@pytest.mark.parametrize("endings", [["\n"], ["\r\n"], ["\r\n", "\n"], ["\n", "\r\n"]])
def test_parsed_values_are_independent_of_line_endings(spark, tmp_path, endings):
    lines = [
        "n,text",
        '1,"x\r\ny"',
        "2, bare ",
        "3,",
        "",
        '4,""',
        '5,"two\nlines"',
        '6,5" disk',
    ]
    text = "".join(line + endings[i % len(endings)] for i, line in enumerate(lines))
    (tmp_path / "notes.csv").write_bytes(text.encode())
    expected = ["x\r\ny", " bare ", None, "", "two\nlines", '5" disk']
    for reader in (read_typed, read_as_text):
        assert (
            values(reader(spark, NOTES_SOURCE, str(tmp_path)), "text", "n") == expected
        )


def test_splittable_file_supports_mixed_line_endings(spark, tmp_path):
    (tmp_path / "notes.csv").write_bytes(
        b'n,text\r\n1,"a,b"\r\n\r\n2,c \r\n3,\r\n4,d\n5,e,f\r\n'
    )
    df = read_typed(spark, replace(NOTES_SOURCE, multi_line=False), str(tmp_path))
    assert values(df, "text", "n") == ["a,b", "c ", None, "d", "e"]
    assert values(df.filter(EXTRA_FIELDS_COLUMN), "n", "n") == [5]


@pytest.mark.parametrize("record", ['1,"two\nlines"', '"1\n",text'])
def test_embedded_newline_raises_when_multi_line_is_disabled(spark, tmp_path, record):
    (tmp_path / "notes.csv").write_text(f'n,text\n-,5" disk\n{record}\n')
    with pytest.raises(PySparkException, match="set multi_line"):
        read_typed(
            spark, replace(NOTES_SOURCE, multi_line=False), str(tmp_path)
        ).collect()


def test_unescaped_quotes_around_multiline_field_parse_as_one_row(spark, tmp_path):
    (tmp_path / "feed.csv").write_bytes(b'1,5" disk,"two\nlines",6" x,7\r\n')
    source = Source(
        "feed", "feed.csv", "a INT, b STRING, c STRING, d STRING, e INT", header=False
    )
    (row,) = read_typed(spark, source, str(tmp_path)).collect()
    assert row == (1, '5" disk', "two\nlines", '6" x', 7, False)


def test_record_with_extra_fields_is_flagged(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('n,text\n1,a\n2,b,lost\n3\n-,"c,d"\n')
    rows = read_typed(spark, NOTES_SOURCE, str(tmp_path)).collect()
    assert rows == [
        (1, "a", False),
        (2, "b", True),
        (3, None, False),
        (None, "c,d", False),
    ]


def test_malformed_field_becomes_null_and_other_fields_are_preserved(spark, tmp_path):
    (tmp_path / "feed.txt").write_text("-;2024-03-10 02:30:00\n")
    source = Source(
        "feed", "feed.txt", "n INT, at TIMESTAMP", header=False, delimiter=";"
    )
    row = collect_single_row(read_typed(spark, source, str(tmp_path)))
    assert row == {
        "n": None,
        "at": parse_utc_timestamp("2024-03-10 02:30:00"),
        EXTRA_FIELDS_COLUMN: False,
    }


def test_source_without_data_rows_is_rejected(spark, tmp_path):
    write_csv(tmp_path / "notes.csv", ["n", "text"], [])
    with pytest.raises(EmptySourceError, match="notes.csv"):
        read_typed(spark, NOTES_SOURCE, str(tmp_path))


def test_read_as_text_uses_header_names_and_adds_source_file(spark, tmp_path):
    write_csv(tmp_path / "notes.csv", ["zip", "text"], [("007", "x")])
    row = collect_single_row(read_as_text(spark, NOTES_SOURCE, str(tmp_path)))
    assert row["zip"] == "007"
    assert row["source_file"].endswith("/notes.csv")


def test_fields_map_to_columns_by_position_in_file_layout(read_indices):
    files = {
        "A+B 5%.csv": SHORT_HEADER + "2024-01-02,1,2,3,4,5,6,7\n",
        "LONG.csv": "a,b,c,d,e,f,g,h,i,j\r\n2024-01-02,1,2,3,4,5,6,7,8,9\r\n",
        "UNLISTED.csv": SHORT_HEADER + "2024-01-02,1,2,3,4,5,6,7\n",
    }
    quotes_df = read_indices(
        files, index("A+B 5%", has_volume=False), index("LONG"), index("ABSENT")
    )
    assert {
        name: (
            row["close_text"],
            row["volume_text"],
            row["pe_text"],
            row["div_yield_text"],
        )
        for name, row in collect_by_key(quotes_df, "source_file").items()
    } == {"A+B 5%.csv": ("4", None, "5", "7"), "LONG.csv": ("4", "5", "7", "9")}


def test_reads_part_files_and_repeated_uploads(read_indices):
    paths = [
        "source_file=A%3AB.csv/1.csv",
        "source_file=A%3AB.csv/2.csv",
        "C.csv",
        "later/C.csv",
    ]
    quotes_df = read_indices(
        dict.fromkeys(paths, SHORT_HEADER + "2024-01-02,1,1,1,1\n"),
        index("A:B"),
        index("C"),
    )
    assert (
        values(quotes_df, "source_file", "source_file")
        == ["A:B.csv"] * 2 + ["C.csv"] * 2
    )


def test_registered_files_without_data_rows_are_rejected(read_indices):
    files = {
        "A.csv": SHORT_HEADER,
        "B.csv": "",
        "C.csv": SHORT_HEADER + "-,-\n",
        "STRAY.csv": "",
    }
    with pytest.raises(EmptySourceError, match=r"in A\.csv, B\.csv$"):
        read_indices(files, index("A"), index("B"), index("C"))


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_large_file_of_blank_lines_is_rejected(read_indices, ending):
    with pytest.raises(EmptySourceError, match=r"in A\.csv$"):
        read_indices({"A.csv": SHORT_HEADER + ending * 5000}, index("A"))


def test_registered_file_that_spark_treats_as_hidden_is_rejected(read_indices):
    files = dict.fromkeys(["A.csv", "_U.csv"], SHORT_HEADER + "2024-01-02,1,1,1,1\n")
    with pytest.raises(EmptySourceError, match=r"in _U\.csv$"):
        read_indices(files, index("A"), index("_U"))


def test_missing_registered_file_is_logged(read_indices, caplog):
    assert (
        read_indices(
            {"A.csv": SHORT_HEADER + "-,-\n"}, index("A"), index("GONE")
        ).count()
        == 1
    )
    assert "1 registered file(s) have not landed, such as GONE.csv" in caplog.text


def test_empty_upload_is_rejected_despite_earlier_valid_upload(read_indices):
    files = {
        "A.csv": SHORT_HEADER + "2024-01-02,1,1,1,1\n" * 500,
        "later/A.csv": SHORT_HEADER,
    }
    with pytest.raises(EmptySourceError, match=r"in A\.csv$"):
        read_indices(files, index("A"))


@pytest.mark.parametrize(
    "text",
    [
        None,
        "{not json",
        "[]",
        '{"sources": {}}',
        read_default_manifest_text("retail").replace('"drop"', '"ignore"'),
        read_default_manifest_text("retail").replace('"delimiter"', '"delimeter"'),
    ],
    ids=[
        "absent",
        "not json",
        "not an object",
        "no sources",
        "unknown action",
        "unknown field",
    ],
)
def test_invalid_manifest_is_rejected(spark, tmp_path, text):
    if text is not None:
        (tmp_path / "manifest.json").write_text(text)
    with pytest.raises(ManifestError, match="manifest.json"):
        load_manifest(spark, "retail", str(tmp_path / "manifest.json"))


def test_source_entry_overrides_manifest_defaults(spark, tmp_path):
    config = json.loads(read_default_manifest_text("retail"))
    config["sources"]["raw_orders"] |= {"delimiter": "|", "path": "/elsewhere/orders"}
    config["sources"]["raw_orders"]["options"] = {"encoding": "ISO-8859-1"}
    (tmp_path / "manifest.json").write_text(json.dumps(config))
    manifest = load_manifest(spark, "retail", str(tmp_path / "manifest.json"))
    orders = manifest["raw_orders"]
    sellers = manifest["raw_sellers"]
    assert (orders.delimiter, orders.location("/landing")) == ("|", "/elsewhere/orders")
    assert orders.options == sellers.options | {"encoding": "ISO-8859-1"}
    assert (sellers.delimiter, sellers.location("/landing")) == (
        ",",
        "/landing/sellers.csv",
    )


def test_source_file_is_derived_without_regexp_extract(read_indices):
    paths = [
        "source_file=A%3D1.csv/part-0",
        "source_file=/B.csv",
        "old_source_file=B.csv/C.csv",
    ]
    files = dict.fromkeys(paths, SHORT_HEADER + "2024-01-02,1,1,1,1\n")
    quotes_df = read_indices(files, index("A=1"), index("B"), index("C"))
    assert values(quotes_df, "source_file", "source_file") == [
        "A=1.csv",
        "B.csv",
        "C.csv",
    ]
    assert "regexp_extract" not in get_physical_plan(quotes_df)


def test_many_small_files_are_read_with_multiple_tasks_per_core(spark, read_indices):
    num_cores = spark.sparkContext.defaultParallelism
    names = [f"I{i}" for i in range(8 * num_cores)]
    files = {f"{name}.csv": SHORT_HEADER + "2024-01-02,1,1,1,1\n" for name in names}
    with temporary_settings(spark, get_small_file_settings(spark)):
        assert (
            read_indices(files, *map(index, names)).rdd.getNumPartitions()
            >= 2 * num_cores
        )
