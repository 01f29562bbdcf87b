"""Tests for CSV ingestion and export."""

import csv
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, lit

from clickmart.operators.csv_records import (
    find_rejected_lines,
    find_rejected_records,
    parse_records,
)
from clickmart.operators.extract import cast_to_raw_schema
from clickmart.plans import ingest, publish
from clickmart.queries.definitions import load_sql_definition
from clickmart.queries.ingestion import load_raw_csv
from clickmart.queries.layers import build_materialized_marts
from clickmart.schemas import EVENT_EXPORT, EXTRACT_LINES
from clickmart.sources import csv_exports, csv_extracts, inputs
from clickmart.sources.csv_extracts import LandedExtracts, write_extract
from clickmart.sources.parquet import write_event_shards
from clickmart.sources.scratch import TempTables
from tests.building import table
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    assert_same_rows,
    track_rows_shuffled,
)

# Synthetic test data: one valid record and one with a nonexistent date.
VALID_LINE = "20201105,2020-11-05 08:30:12.25 UTC,purchase,1.20,7,,,,,,,2.675,1"
INVALID_LINE = VALID_LINE.replace("11-05", "11-31")


def with_city(city: str) -> str:
    return VALID_LINE.replace("7,,,,", '7,,,,"{}"'.format(city.replace('"', '""')), 1)


def parse_csv_files(directory: str) -> list[list[list[str]]]:
    files = []
    for path in sorted(Path(directory).glob("part-*")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            files.append(list(csv.reader(csv_file)))
    return files


@pytest.fixture(scope="module")
def odd_marts(spark, odd_dir):
    return build_materialized_marts(spark, odd_dir)


def test_extract_load_is_all_or_nothing(spark, tmp_path):
    landing = tmp_path / "land ing"
    (landing / "parts").mkdir(parents=True)
    (landing / "good.csv").write_bytes(
        f"header\r\n{VALID_LINE}\r\n{VALID_LINE}".encode()
    )
    (landing / "blank_header.csv").write_text(f"\n{VALID_LINE}\n")
    (landing / "blank_line.csv").write_text(f"header\n{VALID_LINE}\n\n{VALID_LINE}\n")
    (landing / "parts" / "1.csv").write_text(f"header\n{VALID_LINE}\n")
    (landing / "parts" / "2.csv").write_text(f"header\n{VALID_LINE}\n{INVALID_LINE}\n")

    for expected_count in (3, 6):
        rejected_df = ingest.load_extracts(
            spark,
            str(landing),
            "wholly.events",
            f"{tmp_path}/bad",
            location=f"{tmp_path}/raw",
        )
        loaded_df = spark.table("wholly.events").select(
            "user_pseudo_id", "purchase_revenue"
        )
        assert_rows(loaded_df, [("1.20", Decimal("2.68"))] * expected_count)
        # Simulate a new Spark application: the catalog is empty but the data files remain.
        spark.sql("DROP TABLE wholly.events")
    assert sorted(map(tuple, rejected_df.collect())) == [
        ("blank_line.csv", 1, ["shape"]),
        ("parts", 1, ["event_time"]),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad/rejected_lines")
    assert_rows(
        quarantined_df.select("line_no", "line_text"), [(3, ""), (3, INVALID_LINE)]
    )


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path, configured):
    configured("spark.sql.files.maxPartitionBytes", 1000)
    (tmp_path / "large.csv").write_text("".join(f"{n}\n" for n in range(1, 2001)))
    with TempTables(spark) as temp_tables:
        extracts = LandedExtracts(spark, str(tmp_path), temp_tables)
        lines_df = extracts.numbered(extracts.records())
        assert_rows(
            lines_df.select("line_no", "line_text"),
            [(n, str(n)) for n in range(2, 2001)],
        )


def test_quoted_line_breaks_load_across_splits(spark, tmp_path, configured):
    configured("spark.sql.files.maxPartitionBytes", 700)
    rng = random.Random(1)
    landing = tmp_path / "landing"
    cities = [
        "".join(rng.choices('a",\r\n\n', k=rng.randint(1, 9))) for _ in range(200)
    ]
    landing.mkdir()
    for name, line_end in (("unix", "\n"), ("windows", "\r\n")):
        text = line_end.join(['an "odd header', *map(with_city, cities), ""])
        (landing / name).write_bytes(text.encode())
    (landing / "plain").write_text(f"header\n{with_city('Lima')}\n")
    ingest.load_extracts(
        spark, str(landing), "breaks.events", str(tmp_path), location=str(tmp_path)
    )
    assert_rows(
        spark.table("breaks.events").select("city"), zip([*cities, *cities, "Lima"])
    )


def test_unclosed_quote_does_not_consume_rest_of_file(spark, tmp_path):
    (tmp_path / "open.csv").write_text(
        "\n".join(["header", VALID_LINE, '"open', *[VALID_LINE] * 1000])
    )
    with TempTables(spark) as temp_tables:
        extracts = LandedExtracts(spark, str(tmp_path), temp_tables)
        rejected_df = extracts.numbered(find_rejected_records(extracts.records()))
        assert_rows(
            rejected_df.select("line_no", "line_text", "reason"),
            [(3, '"open', "shape")],
        )


def test_archive_load_preserves_record_boundaries_without_shuffling_valid_rows(
    spark, tmp_path, configured
):
    configured("spark.sql.autoBroadcastJoinThreshold", -1)
    files = {
        "break.csv": [with_city("a\r\nb")],
        "two in one.csv": [f"{VALID_LINE}\r\n{VALID_LINE}"],
        "one in two.csv": with_city("a\nb").split("\n"),
        "売上" * 100: [with_city("京都")] * 5000,
    }
    rows = [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(["h", *lines], 1)
    ]
    archive_df = table(spark, rows, EXTRACT_LINES)
    landing = f"{tmp_path}/landing"
    line_end = csv_extracts.unpack_extracts(archive_df, landing)
    with track_rows_shuffled(spark) as get_rows_shuffled:
        rejected_df = ingest.load_extracts(
            spark,
            landing,
            "kept.events",
            str(tmp_path),
            location=str(tmp_path),
            line_end=line_end,
        )
    assert get_rows_shuffled() < 200
    assert_rows(
        spark.table("kept.events").groupBy("city").count(),
        [("a\r\nb", 1), ("京都", 5000)],
    )
    extract_col = concat(
        lit("extract="), csv_extracts.safe_extract_name("file_name")
    ).alias("extract")
    assert_same_rows(
        rejected_df.select("extract"),
        find_rejected_lines(archive_df).select(extract_col).distinct(),
    )
    assert rejected_df.count() == 2


def test_ingest_via_csv_quarantines_invalid_rows_individually(spark, tmp_path):
    min_micros = -62_135_596_800 * 10**6
    max_micros = 253_402_300_800 * 10**6 - 1
    valid_rows = [
        (min_micros, "a\r"),
        (max_micros, '\n"\r\n'),
        (None, " \\"),
        (-(2**55), None),
    ]
    invalid_rows = [(min_micros - 1, "b"), (max_micros + 1, "c"), (0, "\n" * 101)]
    common_fields = {"event_date": "20240101", "event_name": "purchase"}
    rows = [
        {"event_timestamp": ts, "geo": {"city": city}}
        for ts, city in valid_rows + invalid_rows
    ]
    export_df = table(spark, [common_fields | row for row in rows], EVENT_EXPORT)
    raw_df = ingest.ingest_via_csv(
        export_df, "20240101", "20240131", str(tmp_path), "handed.events"
    )
    assert_rows(raw_df.selectExpr("unix_micros(event_time)", "city"), valid_rows)
    reasons_df = spark.read.parquet(
        f"{tmp_path}/20240101-20240131/misfit_events"
    ).select("reason")
    assert_rows(reasons_df, zip(["event_time", "event_time", "city"]))


def test_multipart_extract_load_matches_sql_definition(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(csv_extracts, "LINES_PER_PART", 8)
    assert_matches_sql(
        load_raw_csv(spark, odd_dir), load_sql_definition("load_raw_csv"), odd_dir
    )


def test_csv_extract_round_trip_matches_direct_load(spark, sample_dir, tmp_path):
    write_event_shards(inputs.event_export(spark, sample_dir), f"{tmp_path}/export")
    flat_df = ingest.extract_to_csv(
        spark,
        f"{tmp_path}/export",
        "20201101",
        "20201130",
        str(tmp_path),
        stages=["purchase"],
    )
    files = parse_csv_files(f"{tmp_path}/extracts/20201101-20201130")
    assert all(records[0] == flat_df.columns for records in files)
    assert sum(len(records) - 1 for records in files) == flat_df.count() > 0

    edge_cases = [
        {"purchase_revenue": x, "city": ' a "b", \\'} for x in (1e-7, 12345678.905)
    ]
    flat_df = flat_df.filter("length(traffic_source) <= 100").union(
        table(spark, edge_cases, flat_df.schema)
    )
    write_extract(flat_df, f"{tmp_path}/landing", "purchases")
    ingest.load_extracts(
        spark,
        f"{tmp_path}/landing",
        "direct.events",
        f"{tmp_path}/bad",
        location=f"{tmp_path}/raw",
    )
    assert_same_rows(spark.table("direct.events"), cast_to_raw_schema(flat_df)[0])


def test_every_funnel_event_is_stored_or_quarantined(spark, odd_dir, tmp_path):
    export_df = inputs.event_export(spark, odd_dir).filter("event_name = 'purchase'")
    write_event_shards(export_df, f"{tmp_path}/export")
    for _ in range(2):
        ingest.extract_to_raw(spark, f"{tmp_path}/export", "0", "Z", str(tmp_path))
    table_names = ("raw_events", "ambiguous_events", "misfit_events")
    row_counts = [
        spark.read.parquet(f"{tmp_path}/{name}").count() for name in table_names
    ]
    assert all(row_counts)
    assert sum(row_counts) == export_df.count()


def test_exported_marts_round_trip_exactly(spark, odd_marts, tmp_path):
    for _ in range(2):
        export_dirs = publish.export_marts(odd_marts, str(tmp_path))
    for name, mart_df in odd_marts._asdict().items():
        assert_same_rows(
            csv_exports.read_export(spark, export_dirs[name], mart_df.schema), mart_df
        )


def test_exported_reports_preserve_values_and_order(odd_marts, tmp_path):
    exported_reports = publish.export_analysis_reports(odd_marts, str(tmp_path))
    for name, report in publish.ANALYSIS_REPORTS.items():
        assert_same_rows(exported_reports[name], report(odd_marts))
    files = parse_csv_files(f"{tmp_path}/top_customers")
    exported_ids = [row[0] for records in files for row in records[1:]]
    expected_rows = (
        publish.ANALYSIS_REPORTS["top_customers"](odd_marts).fillna("NULL").collect()
    )
    assert exported_ids == [row.customer_id for row in expected_rows]


@pytest.mark.parametrize("kept", ["true", "id >= 13", "false"])
def test_every_exported_file_has_one_header(spark, tmp_path, monkeypatch, kept):
    monkeypatch.setattr(csv_exports, "RECORDS_PER_FILE", 4)
    df = spark.range(25, numPartitions=3).filter(kept)
    files = parse_csv_files(csv_exports.export_csv(df, str(tmp_path), "numbers"))
    assert files
    assert all(records[:1] == [["id"]] and len(records) <= 5 for records in files)
    exported_ids = [int(row[0]) for records in files for row in records[1:]]
    assert exported_ids == [row.id for row in df.collect()]


def test_dashboard_tables_match_report_output(odd_marts, tmp_path):
    dashboard_tables = publish.refresh_dashboard(odd_marts, str(tmp_path))
    for name, entry in publish.DASHBOARD.items():
        assert_same_rows(dashboard_tables[name], entry.report(odd_marts))


def test_fast_path_regex_does_not_accept_invalid_dates(spark):
    days = [
        f"{y}-{m:02}-{d:02}" for y in (2020, 2021) for m in range(14) for d in range(33)
    ]
    lines = [(day, 2, VALID_LINE.replace("2020-11-05", day)) for day in days]
    valid_days = {str(date(2020, 1, 1) + timedelta(n)) for n in range(731)}
    rejected_df = find_rejected_lines(table(spark, lines, EXTRACT_LINES)).select(
        "file_name", "reason"
    )
    assert_rows(
        rejected_df, [(day, "event_time") for day in days if day not in valid_days]
    )


def test_quoted_special_characters_load_unchanged(spark):
    # Generate random strings from characters that CSV parsers treat specially.
    rng, alphabet = random.Random(0), '",\\ \t\r\n#a\x00\uffff😀'
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(3000)]
    lines = [
        ("f", 2, ',,"{}",,,,,,,,,,'.format(text.replace('"', '""'))) for text in texts
    ]
    lines = table(spark, lines, EXTRACT_LINES)
    assert find_rejected_lines(lines).isEmpty()
    assert_rows(parse_records(lines).select("event_name"), zip(texts))
