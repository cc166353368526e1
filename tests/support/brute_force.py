"""Row-by-row Python reference implementations for expected results that cannot be expressed in SQL."""

import hashlib
import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import date, datetime, time
from types import SimpleNamespace

from cohort_release.model import EVENT_COLUMNS

UUID_4 = re.compile(
    r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
)


def filter_eligible_events(
    events: Iterable,
    start=date(2022, 1, 1),
    end=date(2024, 4, 1),
    without: Iterable = (),
) -> list:
    start_ts = datetime.combine(start, time())
    end_ts = datetime.combine(end, time())
    excluded_ids = set(without) - {None}
    return [
        row
        for row in events
        if row.ts
        and start_ts <= row.ts <= end_ts
        and row.professional_id not in excluded_ids
    ]


def history_lengths(events: Iterable) -> Counter:
    keys = (
        (row.organization_id, row.professional_id, row.professional_cohort)
        for row in events
    )
    return Counter(key for key in keys if None not in key)


def strata(events: Iterable) -> dict[tuple, dict[str, int]]:
    """Return each professional's event count, grouped by (organization, cohort) stratum."""
    members = defaultdict(dict)
    for (organization_id, professional_id, cohort), event_count in history_lengths(
        events
    ).items():
        members[organization_id, cohort][professional_id] = event_count
    return members


def allocate_quotas(
    members: dict[tuple, dict[str, int]], budget: int
) -> dict[tuple, int]:
    population_size = sum(map(len, members.values()))
    quotas = {
        stratum: min(
            len(event_counts), math.ceil(len(event_counts) / population_size * budget)
        )
        for stratum, event_counts in members.items()
    }
    mean_event_counts = {
        stratum: sum(event_counts.values()) / len(event_counts)
        for stratum, event_counts in members.items()
    }
    allocations = {}
    for stratum in sorted(
        members,
        key=lambda stratum: (
            -quotas[stratum],
            -mean_event_counts[stratum],
            -len(members[stratum]),
            stratum,
        ),
    ):
        if budget > 0:
            allocations[stratum] = min(quotas[stratum], budget)
            budget -= allocations[stratum]
    return allocations


def draw_seeded_sample(events: Iterable, budget: int, seed: int = 42) -> list[tuple]:
    members, sample = strata(events), []
    for (organization_id, cohort), sample_size in allocate_quotas(
        members, budget
    ).items():
        sort_keys = {
            professional_id: hashlib.sha256(
                f"draw|{seed}|{organization_id}|{cohort}|{professional_id}".encode()
            ).hexdigest()
            for professional_id in members[organization_id, cohort]
        }
        sample += [
            (organization_id, professional_id, cohort)
            for professional_id in sorted(sort_keys, key=sort_keys.get)[:sample_size]
        ]
    return sample


def parse_csv_records(
    text: str | None, line_numbers: list[int] | None = None
) -> tuple[list[list[str]], bool]:
    """Parse CSV text character by character and return its records and whether all quotes are closed.

    If ``line_numbers`` is given, append each record's starting line number to it.
    """
    text = (text or "").removeprefix("\N{BOM}")
    records = []
    fields = [""]
    position = 0
    record_start = 0
    field_start = 0
    in_quotes = False
    while position < len(text):
        character, step = text[position], 1
        if (
            line_numbers is not None
            and position == record_start
            and not text.startswith(("\n", "\r\n"), position)
        ):
            line_numbers.append(1 + text.count("\n", 0, position))
        if in_quotes and text.startswith('""', position):
            fields[-1], step = fields[-1] + '"', 2
        elif character == '"' and (in_quotes or position == field_start):
            in_quotes = not in_quotes
        elif not in_quotes and character == ",":
            fields, field_start = [*fields, ""], position + 1
        elif not in_quotes and text.startswith(("\n", "\r\n"), position):
            step = 1 if character == "\n" else 2
            records += [fields] if position > record_start else []
            fields = [""]
            record_start = position + step
            field_start = position + step
        else:
            fields[-1] += character
        position += step
    return records + ([fields] if position > record_start else []), not in_quotes


def parse_timestamp(text: str) -> datetime | None:
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    return parsed if len(text) == 19 and parsed.isoformat() == text else None


def read_export(text: str | None) -> tuple[str | None, list[dict]]:
    """Return (error, []) for an unreadable export, otherwise (None, records keyed by column name)."""
    records, quotes_closed = parse_csv_records(text)
    if not records:
        return "empty", []
    header, *data_rows = records
    if not set(EVENT_COLUMNS) <= set(header):
        return "bad_header", []
    if not quotes_closed or any(len(fields) > len(header) for fields in data_rows):
        return "bad_record", []
    return None, [
        {name: [*fields, *[""] * len(header)][header.index(name)] for name in header}
        for fields in data_rows
    ]


def find_export_errors(text: str | None) -> list[tuple]:
    """Return (record index, line number, column, reason) for each validation error in an export."""
    records, quotes_closed = parse_csv_records(text, line_numbers := [])
    if not records:
        return [(0, 1, "", "empty")]
    header, errors = records[0], []
    for record_index, (fields, line_number) in enumerate(zip(records, line_numbers)):
        row = {
            name: [*fields, *[""] * len(header)][header.index(name)] for name in header
        }
        if not quotes_closed and record_index == len(records) - 1:
            errors.append((record_index, line_number, "", "unclosed_quote"))
        elif missing_columns := set(EVENT_COLUMNS) - set(header):
            return [
                (0, line_number, name, "missing_column") for name in missing_columns
            ]
        elif len(fields) > len(header):
            errors.append((record_index, line_number, "", "surplus_cells"))
        elif record_index:
            if not re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", row["professional_cohort"]):
                errors.append(
                    (record_index, line_number, "professional_cohort", "format")
                )
            if not parse_timestamp(row["ts"]):
                matches_format = (
                    re.sub("[0-9]", "0", row["ts"]) == "0000-00-00T00:00:00"
                )
                errors.append(
                    (
                        record_index,
                        line_number,
                        "ts",
                        "impossible" if matches_format else "format",
                    )
                )
    return errors


def load_exports(files: Iterable) -> tuple[list[tuple], list[SimpleNamespace]]:
    """Return the ingestion ledger of (file_id, status, rows_loaded) tuples and the loaded events."""
    ledger, events, seen = [], [], set()
    for file in sorted(files, key=lambda file: (file.received_at, file.file_id)):
        status, rows = read_export(file.file_text)
        if status != "empty" and (file.file_name, file.file_text) in seen:
            status = "repeat"
        seen.add((file.file_name, file.file_text))
        cohorts_valid = all(
            re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", row["professional_cohort"])
            for row in rows
        )
        status = status or (
            "loaded"
            if cohorts_valid and all(parse_timestamp(row["ts"]) for row in rows)
            else "bad_cell"
        )
        rows = rows if status == "loaded" else []
        ledger.append((file.file_id, status, len(rows)))
        events += [
            SimpleNamespace(**{**row, "ts": parse_timestamp(row["ts"])}) for row in rows
        ]
    return ledger, events


def read_registry(text: str | None) -> tuple[str, dict[str, dict[str, str]]]:
    """Return a registry file's status and, if it is valid, the token mapping for each entity type."""
    try:
        document = json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return "not_json", {}
    if not isinstance(document, dict):
        return "not_json", {}
    if not {"organizations", "professionals"} <= set(document):
        return "missing_member", {}
    mappings = {
        entity: document[f"{entity}s"] for entity in ("organization", "professional")
    }
    if all(
        isinstance(mapping, dict)
        and all(isinstance(token, str) for token in mapping.values())
        for mapping in mappings.values()
    ):
        return "ok", mappings
    return "bad_member", {}
