"""Pure-Python reference implementation of the ingestion rules, built on the csv module to verify the Spark versions."""

import csv
import io
import math
import re
from collections.abc import Iterator
from datetime import date

from epibrief.sources import feeds
from epibrief.sources.feeds import CASE_SHEET_HEADERS, LAB_CSV_HEADERS
from tests.support import read_feed_rows


def records(body: str | None) -> list[list[str]]:
    return list(csv.reader(io.StringIO(body or "", newline="")))


def parse_upload_records(body: str | None) -> list[list[str]]:
    return [record for record in records((body or "").removeprefix("\ufeff")) if record]


def leading_day(text: str | None) -> date | None:
    match = re.match(r"(\d{4})([-/])(\d\d)\2(\d\d)", text or "", re.ASCII)
    try:
        return match and date(int(match[1]), int(match[3]), int(match[4]))
    except ValueError:
        return None


def parse_lab_upload(body: str | None) -> tuple[str, list[tuple], int]:
    """Return a file's load status, accepted records and rejected record count."""
    raw_records = parse_upload_records(body)
    if not raw_records:
        return "empty", [], 0
    if list(map(_normalize_header, raw_records[0])) != list(
        map(_normalize_header, LAB_CSV_HEADERS.values())
    ):
        return "bad_header", [], 0
    accepted = list(filter(None, map(_parse_lab_record, raw_records[1:])))
    return "loaded", accepted, len(raw_records) - 1 - len(accepted)


def parse_case_records(exports: list[dict]) -> Iterator[dict]:
    """Yield the valid records from the case tabs with their export ID, oldest export first."""
    for export in sorted(
        exports, key=lambda export: (export["exported_at"], export["export_id"])
    ):
        header, *data_rows = [
            record for record in records(export["body"]) if record
        ] or [[]]
        for record_no, record in enumerate(
            data_rows if export["tab_name"] == "PT Data" else [], start=1
        ):
            cells = {
                name: _get_cell(header, record, source_column)
                for name, source_column in CASE_SHEET_HEADERS.items()
            }
            row = {
                name: text if name in ("entity", "update_flag") else _parse_count(text)
                for name, text in cells.items()
            }
            row["report_date"] = leading_day(cells["report_date"])
            if row["entity"] and row["report_date"]:
                yield {"export_id": export["export_id"], "record_no": record_no, **row}


def parse_care_grid(body: str | None) -> list[tuple] | None:
    """Parse a grid into (sheet row, code, deaths) tuples, or return None if a required header is missing."""
    header, *data_rows = [record[1:13] for record in records(body)[2:17]] or [[]]
    if "P/T" not in header or "# Deaths in LTC" not in header:
        return None
    cells = (
        (_get_cell(header, record, "P/T"), _get_cell(header, record, "# Deaths in LTC"))
        for record in data_rows
    )
    return [
        (sheet_row, code, _parse_count(deaths))
        for sheet_row, (code, deaths) in enumerate(cells, start=4)
        if code
    ]


def parse_care_rows(exports: list[dict]) -> Iterator[tuple]:
    for export in exports:
        for sheet_row, code, deaths in (
            export["tab_name"] == "LTC" and parse_care_grid(export["body"])
        ) or []:
            yield export["export_id"], sheet_row, export["workbook"], export[
                "exported_at"
            ], code, deaths


def find_rejected_records(input_dir: str) -> Iterator[tuple]:
    """Yield (source, ID, record number, reason) for every file or record rejected during ingestion."""

    def get_first_rejection(
        source: str, source_id: int, record_no: int | None = None, **violations: object
    ) -> list[tuple]:
        return [
            (source, source_id, record_no, reason)
            for reason, failed in violations.items()
            if failed
        ][:1]

    for row in read_feed_rows(input_dir, feeds.LAB_REPORTS):
        entity_violations = {
            "no_entity": row["entity"] is None,
            "reserved_entity": row["entity"] in ("Nationwide", "Repatriated"),
        }
        yield from get_first_rejection(
            "lab_reports",
            row["submission_id"],
            **entity_violations,
            no_date=not leading_day(row["reported_at"]),
        )
    for row in read_feed_rows(input_dir, feeds.DAILY_CASES):
        yield from get_first_rejection(
            "daily_cases",
            row["row_id"],
            no_entity=row["entity"] is None,
            no_date=not row["dated_at"],
        )
    for file in read_feed_rows(input_dir, feeds.LAB_FILES):
        status = parse_lab_upload(file["body"])[0]
        yield from get_first_rejection(
            "lab_files", file["file_id"], **{status: status != "loaded"}
        )
        for record_no, record in enumerate(
            parse_upload_records(file["body"])[1:] if status == "loaded" else [],
            start=1,
        ):
            violations = {
                "field_count": len(record) != 7,
                "bad_number": not _parse_lab_record(record),
            }
            yield from get_first_rejection(
                "lab_files", file["file_id"], record_no, **violations
            )
    for export in read_feed_rows(input_dir, feeds.SHEET_EXPORTS):
        source_key, body = ("sheet_exports", export["export_id"]), export["body"]
        if export["tab_name"] == "LTC":
            yield from get_first_rejection(
                *source_key, empty=not body, bad_header=parse_care_grid(body) is None
            )
        header, *data_rows = [record for record in records(body) if record] or [[]]
        for record_no, record in enumerate(
            data_rows if export["tab_name"] == "PT Data" else [], start=1
        ):
            entity, day = (
                _get_cell(header, record, source_column)
                for source_column in ("prname", "date")
            )
            yield from get_first_rejection(
                *source_key,
                record_no,
                no_entity=not entity,
                no_date=not leading_day(day),
            )


def _normalize_header(header: str) -> str:
    return "".join(filter(str.isalpha, header.lower()))


def _parse_lab_record(record: list[str]) -> tuple | None:
    if len(record) != 7:
        return None
    day, entity, *counts, percent, updated_at, note = (
        None if field in ("", "NA") else field for field in record
    )
    if any(
        count
        and not (re.fullmatch(r"[+-]?[0-9]+", count) and -(2**63) <= int(count) < 2**63)
        for count in counts
    ):
        return None
    if percent and not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", percent
    ):
        return None
    if percent and math.isinf(float(percent)):
        return None
    return (
        day,
        entity,
        *(count and int(count) for count in counts),
        percent and float(percent),
        updated_at,
        note,
    )


def _get_cell(header: list[str], record: list[str], column_name: str) -> str | None:
    return (
        next(
            (
                text
                for name, text in zip(header, record, strict=False)
                if name == column_name
            ),
            None,
        )
        or None
    )


def _parse_count(text: str | None) -> int | None:
    digits = (text or "").replace(",", "")
    return int(digits) if re.fullmatch(r"-?[0-9]{1,18}", digits) else None
