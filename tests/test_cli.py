"""End-to-end CLI tests, from CSV exports to a published brief. All data is synthetic."""

import shutil
from collections.abc import Callable, Iterator
from datetime import date
from inspect import signature
from pathlib import Path
from unittest.mock import patch

import pytest

from epibrief import cli
from epibrief.catalog import all_jobs
from epibrief.plans.brief.publish import get_editions_folder
from epibrief.plans.ingest.csv_import import (
    import_csv_feeds,
    read_case_csv,
    read_lab_csv,
)
from epibrief.plans.upkeep.running_totals import get_running_totals_table
from epibrief.settings import Settings
from epibrief.sources.feeds import SchemaMismatch
from epibrief.sources.store import StoredTable
from tests.event_log import EventLog
from tests.made_up import to_csv_text, days
from tests.support import configured, read_csv_parts, rows_of

EXAMPLE_DIR = Path(__file__).parents[1] / "examples/canada"
LAB_HEADER = (
    "Jurisdiction,Submitted.By,Report.Date,Tests.Performed,Positive.Test.Results,Percent.Positive.Test.Results,"
    "Latest.Update.Date"
)
CASE_HEADER = "pruid,prname,date,update,numtotal,numrecover,numdeaths,numtoday,numdeathstoday,numactive,Remarks"
WRITING_JOBS = [
    name
    for name, job in all_jobs().items()
    if "output_dir" in signature(job).parameters
]


@pytest.fixture(scope="module")
def run(spark) -> Iterator[Callable[..., None]]:
    with patch.object(cli, "build_session", spark.newSession):
        yield lambda *args: cli.main(list(map(str, args)))


@pytest.fixture
def exports(tmp_path) -> Path:
    dates = list(days("2021-01-24", "2021-02-10"))
    lab_rows = [
        ["Yukon", "two\nlines", f"{day}, 08:00:00", 100, "NA", 5, ""] for day in dates
    ]
    lab_rows += [
        ["Alberta", "", f"{day}, 09:00:00", 2000, 200, "", ""] for day in dates
    ]
    entities = ("Canada", "Yukon", "Alberta")
    case_rows = [
        [1, name, day, "TRUE", "1,500", 900, 40, 20, 1, 560, ""]
        for name in entities
        for day in dates
    ]
    files = {
        "lab_reports.csv": f"{LAB_HEADER}\n{to_csv_text(lab_rows)}",
        "daily_cases.csv": f"{CASE_HEADER}\n{to_csv_text(case_rows)}",
        "care_deaths.csv": '\ufeff,Title\n\n,P/T,Homes,# Deaths in LTC\n,AB,3,"1,204"\n,YT,1,<5\n',
        "population.csv": 'entity,population\nAlberta,"4,000,000"\nYukon,40000\nCanada,40000000\n,\n',
    }
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for name, text in files.items():
        (export_dir / name).write_text(text, encoding="utf-8")
    shutil.copy(EXAMPLE_DIR / "entities.csv", export_dir)
    return export_dir


def test_publishes_brief_from_csv_exports(spark, run, exports, tmp_path):
    run("import", "--input", exports, "--output", tmp_path / "feeds")
    options = ["--run-date", "2021-02-10", "--settings", EXAMPLE_DIR / "settings.toml"]
    run(
        "run",
        "publish_daily_brief",
        "--input",
        tmp_path / "feeds",
        "--output",
        tmp_path,
        *options,
    )

    edition_dir = get_editions_folder(spark, str(tmp_path), date(2021, 2, 10)).newest()
    assert [
        "|".join(record)
        for record in read_csv_parts(f"{edition_dir}/csv/situation_table")[1:]
    ] == [
        "Alberta|1,500|20|0.5|560|40|34,000|10.0%|8|9.0|2,000|0.5|10.0%",
        "Yukon|1,500|20|50.0|560|40|1,700|5.0%|42|19.0|100|2.5|5.0%",
        "Total|1,500|20|0.0|560|40|35,776|9.8%|1|9.2|2,100|0.05|9.8%",
    ]
    assert read_csv_parts(f"{edition_dir}/csv/care_home_deaths_table")[1:] == [
        ["AB", "4,000,000", "40", "1,204"],
        ["YT", "40,000", "40", ""],
        ["CA", "40,000,000", "40", ""],
    ]


@pytest.mark.parametrize(
    ("name", "text"),
    [("population.csv", "entity,people\n"), ("care_deaths.csv", "\n\n,P/T\n")],
)
def test_import_writes_nothing_when_column_is_missing(
    run, exports, tmp_path, name, text
):
    (exports / name).write_text(text)
    with pytest.raises(SchemaMismatch, match=name):
        run("import", "--input", exports, "--output", tmp_path / "feeds")
    assert not (tmp_path / "feeds").exists()


@pytest.mark.side_by_side
def test_read_lab_csv_preserves_notes_and_quarantines_invalid_records(spark, tmp_path):
    valid = ['"A, ""B""",,2021/02/03,-5,,2.5,NA,"a note, quoted"', "NA,,,,,,,"]
    invalid = [
        "B,,2021-05-01,1,204,12,1.0,2021-05-02,x",
        "NA,,,12",
        'B,,2021-05-01,"1,204",,,,',
        "B,,,1,1,1e999,,",
    ]
    (tmp_path / "lab.csv").write_bytes(
        "\r\n".join([f"\ufeff{LAB_HEADER},Note", *valid, *invalid]).encode()
    )
    valid_df, rejected_df = read_lab_csv(spark, f"{tmp_path}/lab.csv")

    assert rows_of(valid_df) == [
        (1, 'A, "B"', "2021/02/03", -5, None, 2.5, None, "a note, quoted"),
        (2, *[None] * 7),
    ]
    record_nos, reasons, raw_texts, files, record_nos_in_file = zip(
        *rows_of(rejected_df), strict=True
    )
    assert (
        set(files) == {f"file:{tmp_path}/lab.csv"} and record_nos_in_file == record_nos
    )
    assert record_nos == (3, 4, 5, 6) and reasons == (
        "field_count",
        "field_count",
        "bad_number",
        "bad_number",
    )
    assert raw_texts[0].strip() == invalid[0] and "1,204" in raw_texts[2]


@pytest.mark.side_by_side
def test_read_lab_csv_parses_multiline_notes(spark, tmp_path):
    (tmp_path / "lab.csv").write_text(
        f'{LAB_HEADER},Note\nA,,,1,,,,"two\nlines"\nB,,,2,,,,\n'
    )
    assert rows_of(
        read_lab_csv(spark, f"{tmp_path}/lab.csv").rows, "tests", "note"
    ) == [(1, "two\nlines"), (2, None)]


def test_import_assigns_row_ids_in_file_order_and_partitions_large_files(
    spark, exports, tmp_path
):
    (exports / "daily_cases.csv").unlink()
    (exports / "daily_cases.csv").mkdir()
    for name, totals in (
        ("part-1.csv", range(1, 3)),
        ("part-2.csv", range(3, 5_001)),
        ("part-3.csv", [5_001]),
    ):
        rows = [
            [1, "Yukon", "2021-02-10", "TRUE", total, *[""] * 6] for total in totals
        ]
        (exports / "daily_cases.csv" / name).write_text(
            f"{CASE_HEADER}\n{to_csv_text(rows)}"
        )

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "16k"}), EventLog(
        spark
    ).recorded() as metrics:
        import_csv_feeds(spark, str(exports), f"{tmp_path}/feeds")
    cases_df = spark.read.parquet(f"{tmp_path}/feeds/daily_cases.parquet")
    assert sorted(rows_of(cases_df, "row_id", "total_cases")) == [
        (n, n) for n in range(1, 5_002)
    ]
    assert (
        max(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in metrics.tasks
        )
        < 1_000
    )


@pytest.mark.side_by_side
def test_case_row_with_shifted_columns_is_quarantined(spark, tmp_path):
    (tmp_path / "cases.csv").write_text(
        f"{CASE_HEADER}\n1,Yukon,2021-02-10,TRUE,1,500,900,40,20,1,560,\n"
    )
    valid_df, rejected_df = read_case_csv(spark, f"{tmp_path}/cases.csv")
    assert valid_df.isEmpty() and rows_of(rejected_df, "record_no", "reason") == [
        (1, "field_count")
    ]


def test_read_only_job_result_is_printed_or_stored(spark, run, rough, tmp_path, capsys):
    run("run", "trend_value_range", "--input", rough)
    assert "upper_limit" in capsys.readouterr().out

    run("run", "weekly_hotspots", "--input", rough, "--output", tmp_path, "--places", 2)
    assert set(
        rows_of(StoredTable(spark, f"{tmp_path}/weekly_hotspots").read(), "place")
    ) == {(1,), (2,)}


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", WRITING_JOBS)
def test_writing_job_result_is_also_stored(spark, run, rough, tmp_path, name):
    job = all_jobs()[name]
    if name == "extend_running_totals":
        # This table is merge-on-read, so its plan is more than a plain scan.
        result_df = job(spark, rough, str(tmp_path))
        assert result_df.sameSemantics(
            get_running_totals_table(spark, str(tmp_path))
            .read()
            .select(result_df.columns)
        )
    elif getattr(job, "returns_stored_rows", False):
        result_df = job(spark, rough, str(tmp_path))
        plan = result_df._jdf.queryExecution().optimizedPlan().toString()
        assert {line.strip(" +-").split()[0] for line in plan.splitlines()} <= {
            "Project",
            "Filter",
            "Relation",
        }
    else:
        run(
            "run",
            name,
            "--input",
            rough,
            "--output",
            tmp_path,
            "--run-date",
            "2021-05-20",
        )
        result_df = StoredTable(spark, f"{tmp_path}/{name}_result").read()
    assert not result_df.isEmpty() and all(
        str(tmp_path) in path for path in result_df.inputFiles()
    )


def test_every_job_is_listed_and_documented(run, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )
    job_docs = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"`{name}`" not in job_docs] == []


@pytest.mark.parametrize(
    "line", ["window_length = 14", "window_days = 0", 'history_start = "2021-01-23"']
)
def test_unknown_or_invalid_setting_raises(line):
    with pytest.raises((TypeError, ValueError), match=line.split()[0]):
        Settings().with_toml(line)
