"""A small platform with every oddity that the tables allow. All ids and texts are made up for the tests."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from cohort_release.model import EVENT_COLUMNS, EVENT_TYPES
from tests.support.tables import PlatformTables

# The last two ids sort differently by code point than by UTF-16 code unit.
EDGE_CASE_IDS = [
    "",
    " padded ",
    "007",
    "7",
    "NULL",
    "Éloïse",
    "éloïse",
    'say "a,b"',
    "in-both",
    "ＺＺ",
    "𝒜𝒜",
]
ORGANIZATIONS = [*(f"org-{n}" for n in range(40)), "ORG-1", *EDGE_CASE_IDS]
PROFESSIONALS = [*EDGE_CASE_IDS, "PRO-1", *(f"pro-{n}" for n in range(640))]
COHORTS = [
    "2019-01-01",
    "2019-07-01",
    "2020-03-01",
    "2021-11-01",
    "2021-14-01x",
    "2020-03-15",
    "20",
    "",
]
EDGE_CASE_TIMESTAMPS = [
    datetime(2022, 1, 1),
    datetime(2021, 12, 31, 23, 59, 59),
    datetime(2024, 4, 1),
    datetime(2024, 4, 1, 0, 0, 0, 1),
    datetime(2024, 4, 1, 0, 0, 1),
    datetime(2024, 7, 1),
    datetime(2023, 5, 1),
    datetime(2023, 3, 26, 2, 30),
    datetime(1969, 12, 31, 12),
    datetime(1500, 6, 1),
    datetime(9999, 12, 31, 23, 59, 59),
]
DETAILS = [
    "",
    "NULL",
    "  spaces ",
    'a "quote", a comma',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "#hash",
    "予定 🌱",
    "ask pro-3, PRO-3 and org-2 (not pro-3x or xorg-2)",
    "in-both_007;7 ÉLOÏSE Éloïse éLOïSE",
    "pro-5 " * 300,
]
PERIODS = [
    (date(2022, 1, 1), date(2023, 5, 1)),
    (date(2022, 1, 1), date(2024, 4, 1)),
    (date(2023, 5, 1), date(2024, 4, 1)),
    (date(2023, 5, 1), date(2023, 5, 1)),
    (date(2023, 6, 1), date(2023, 1, 1)),
    (date(1960, 1, 1), date(2022, 6, 1)),
    (date(2030, 1, 1), date(2031, 1, 1)),
]

_HEADER = ",".join(EVENT_COLUMNS)
_RECORD = "org-1,007,2020-03-01,2023-01-05T09:45:43,message_sent"
# Synthetic exports with deliberately unusual or corrupted content.
EDGE_CASE_EXPORTS = [
    None,
    "",
    "\N{BOM}",
    "\n\r\n",
    _HEADER,
    f"\N{BOM}\n\n{_HEADER}\r\n\r\n{_RECORD}\r\n{_RECORD}",
    f'{_HEADER},detail\n{_RECORD},"a ""b"", c\r\n\nd\\"\n{_RECORD}\n{_RECORD},lone\rreturn\n{_RECORD},5" disk\n',
    f"{_HEADER},ts,note,Note,a.b,\n{_RECORD},later,x,y,z,nameless\n",
    '"ts","event_type","professional_id","organization_id","professional_cohort"\n'
    '"2023-03-26T02:30:00",""," padded ","","2019-13-45x"\n"0001-01-01T00:00:00","x","","","2019-01-01"',
    f"{_HEADER}\n{_RECORD},surplus\n",
    f"{_HEADER}\n{_RECORD},\n",
    f'{_HEADER},detail\n{_RECORD},"cut ""off""\n{_RECORD}\n',
    f"{_HEADER}\n{_RECORD}\norg-1,007,2020-03",
    f'{_HEADER}\n""\n',
    f"{_HEADER}\n \n",
    f"{_HEADER}\n{_RECORD.replace('01-05', '02-30')}\n",
    f"{_HEADER.upper()}\n{_RECORD}\n",
    f"{_HEADER.replace(',', ';')}\n",
    f"{_HEADER.replace(',ts', ', ts')},é,Z,Z\n{_RECORD}\n",
]
# Synthetic registry files with deliberately unusual or corrupted content.
EDGE_CASE_REGISTRY_FILES = [
    None,
    "",
    "null",
    '[{"organizations": {}, "professionals": {}}]',
    '{"organizations": {}, "professionals": {"a": "t"',
    '{"organizations": {}, "professionals": {}} {}',
    "{'organizations': {}, 'professionals': {}}",
    '{"organizations": {}, "professionals": {}, "x": NaN}',
    '{"organizations": {}, "Professionals": {}}',
    '{"organizations": null, "professionals": {}}',
    '{"organizations": "{}", "professionals": {}}',
    '{"organizations": [], "professionals": {}}',
    '{"organizations": {"a": 1}, "professionals": {}}',
    '{"organizations": {}, "professionals": {"a": "t", "a": null}}',
    ' {"organizations": {}, "professionals": {}, "note": [1]}\n',
    '{"organizations": 5, "organizations": {"a": null, "a": "t"}, "professionals": {"\\u00e9": "t", "é": "u"}}',
    '{"organizations": {"a": "t", "b": "t", "c": "c"}, "professionals": {"t": "a", "x": "t", "": ""}}',
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> PlatformTables:
    rng = random.Random(seed)
    events = _events(rng)
    registry = _generate_registry(rng)
    tokens = {(entity, original_id): token for entity, original_id, token in registry}
    runs = _generate_runs(rng)
    rosters, quotas = _generate_rosters_and_quotas(rng, runs, events)
    tables = {
        "care_events": events,
        "raw_events": _generate_raw_events(rng, events),
        "export_files": _generate_export_files(rng, events),
        "id_registry": registry,
        "registry_files": _generate_registry_files(rng, runs),
        "exclusions": _generate_exclusions(rng),
        "wave_settings": [
            ("a/b", 2, 30, *PERIODS[1]),
            ("a/b", 1, 20, *PERIODS[0]),
            ("a/b", 10, 2**62, *PERIODS[2]),
            ("", 1, -5, *PERIODS[1]),
            ("", 3, 9, *PERIODS[4]),
        ],
        "past_runs": runs,
        "past_quotas": quotas,
        "past_rosters": rosters,
        "delivered_events": _generate_deliveries(rng, runs, rosters, events, tokens),
        "trace_requests": _generate_trace_requests(rng, list(tokens.values())),
    }
    platform = PlatformTables(folder)
    for name, rows in tables.items():
        platform.add_file(name, rows[::2])
        platform.add_file(name, rows[1::2])
    return platform


def _maybe_replace(rng: random.Random, value, replacements, probability: float = 0.05):
    return rng.choice(replacements) if rng.random() < probability else value


def _events(rng: random.Random) -> list[tuple]:
    """Generate skewed events: one account has a third of the rows, and one stratum a third of the professionals."""
    rows = []
    for professional in PROFESSIONALS:
        stratum = rng.choice(ORGANIZATIONS), rng.choice(COHORTS)
        organization, cohort = _maybe_replace(
            rng, stratum, [("org-0", COHORTS[0])], 1 / 3
        )
        for _ in range(
            1800
            if professional == "pro-0"
            else min(150, int(2 * rng.paretovariate(1.3)))
        ):
            ts = datetime(2021, 10, 1) + timedelta(hours=rng.randrange(24 * 1000))
            row = (
                _maybe_replace(
                    rng, organization, [None, rng.choice(ORGANIZATIONS)], 0.015
                ),
                _maybe_replace(rng, professional, [None], 0.02),
                _maybe_replace(rng, cohort, [None, *COHORTS[:2]], 0.02),
                _maybe_replace(rng, ts, [None, *EDGE_CASE_TIMESTAMPS], 0.1),
                _maybe_replace(
                    rng, rng.choice(EVENT_TYPES), [None, "", "Message_Sent", "other"]
                ),
                _maybe_replace(rng, None, DETAILS, 0.2),
                ts.date() + timedelta(days=_maybe_replace(rng, 1, [90, 400], 0.1)),
            )
            rows += [row] * _maybe_replace(rng, 1, [2, 3])
    rng.shuffle(rows)
    return rows


def _generate_registry(rng: random.Random) -> list[tuple]:
    organizations = [
        org_id for org_id in ORGANIZATIONS if org_id == "org-0" or rng.random() < 0.8
    ]
    entries = {
        ("organization", org_id): f"o-token-{n}"
        for n, org_id in enumerate(organizations)
    }
    entries |= {
        ("professional", professional): f"p-token-{n}"
        for n, professional in enumerate(PROFESSIONALS[:90])
    }
    entries["professional", "pro-2"] = entries["professional", "pro-3"]
    entries["organization", "org-7"] = entries["organization", "org-0"]
    entries["professional", "pro-4"] = entries["professional", "pro-5"].upper()
    entries["professional", "pro-6"] = "never-active"
    entries["professional", "never-active"] = "p-token-idle"
    entries["device", "pro-200"] = "d-token"
    return [(*key, token) for key, token in entries.items()]


def _generate_exclusions(rng: random.Random) -> list[tuple]:
    excluded_ids = [
        None,
        "unknown",
        " pro-0",
        "NULL",
        "pro-9",
        "pro-9",
        *rng.sample(PROFESSIONALS[20:200], 14),
    ]
    dates = [None, date(2023, 1, 1), date(2023, 9, 1), date(2025, 1, 1)]
    return [
        (professional, rng.choice(dates), rng.choice([None, "opted_out"]))
        for professional in excluded_ids
    ]


def _generate_runs(rng: random.Random) -> list[tuple]:
    dates = [date(2023, 6, 1), date(2023, 9, 1), date(2024, 5, 1)]
    return [
        (
            run,
            1 if run % 3 == 0 else run % 11,
            rng.choice(dates),
            run % 4,
            *rng.choice(PERIODS),
            run % 5 < 2,
        )
        for run in [-3, *range(1, 45), 5000]
    ]


def _generate_rosters_and_quotas(
    rng: random.Random, runs: list[tuple], events: list[tuple]
) -> tuple[list, list]:
    eligible_ids = set(PROFESSIONALS[:110])
    histories = sorted(
        {row[:3] for row in events if None not in row[:3] and row[1] in eligible_ids}
    )
    edge_case_histories = [
        history for history in histories if history[1] in ("pro-0", "pro-2", "pro-3")
    ]
    rosters, quotas = [], {}
    for run, budget in [*((run[0], run[3]) for run in runs), (99, 2)]:
        for history in rng.sample(
            edge_case_histories if run % 7 == 0 else histories, budget
        ):
            rosters += [(run, *history)] * _maybe_replace(rng, 1, [0, 2], 0.1)
            stratum = run, history[0], history[2]
            quotas[stratum] = quotas.get(stratum, 0) + _maybe_replace(rng, 1, [0, 2])
    rosters.append((2, "closed-organization", "never-active", COHORTS[0]))
    rosters.append((2, "org-0", "never-logged", "no-cohort"))
    return rosters, [(*stratum, quota) for stratum, quota in quotas.items()]


def _generate_deliveries(
    rng: random.Random,
    runs: list[tuple],
    rosters: list[tuple],
    events: list[tuple],
    tokens: dict,
) -> list[tuple]:
    periods = {run[0]: run[4:6] for run in runs}
    rows = []
    for run, member in sorted({(row[0], row[2]) for row in rosters}):
        start, end = periods.get(run, PERIODS[0])
        error_rate = 0.2 if run % 4 == 3 else 0
        for organization, professional, cohort, ts, event_type, detail, _ in events:
            if professional == member and (
                ts and start <= ts.date() <= end or rng.random() < error_rate
            ):
                ids = tokens.get(("organization", organization)), tokens.get(
                    ("professional", member), "lost-token"
                )
                ids = _maybe_replace(
                    rng,
                    ids,
                    [(organization, ids[1]), (ids[0], member), (ids[1], None)],
                    error_rate,
                )
                rows += [(run, *ids, cohort, ts, event_type, detail)] * _maybe_replace(
                    rng, 1, [0, 2], error_rate
                )
    return [*rows, *((99, *row[1:]) for row in rows[:20])]


def _generate_raw_events(rng: random.Random, events: list[tuple]) -> list[tuple]:
    invalid_timestamps = [
        None,
        "",
        "2023-01-05",
        "2023-01-05 09:45:43",
        "2023-01-05T09:45:43Z",
        "2023-01-05T09:45:43.5",
        "2023-01-05T09:45:43\n",
        "２０２３-01-05T09:45:43",
        "2023-02-29T00:00:00",
        "1900-02-29T00:00:00",
        "2023-01-05T24:00:00",
        "2016-12-31T23:59:60",
        "0000-01-01T00:00:00",
    ]
    rows = []
    for line_number, (
        organization,
        professional,
        cohort,
        ts,
        event_type,
        *_,
    ) in enumerate(events[:900], start=1):
        batch_id = 0 if line_number % 3 == 0 else line_number % 200
        raw_ts = _maybe_replace(rng, ts and ts.isoformat(), invalid_timestamps, 0.15)
        rows.append(
            (
                batch_id,
                line_number,
                organization,
                professional,
                cohort,
                raw_ts,
                event_type,
            )
        )
    return rows


def _generate_export_files(rng: random.Random, events: list[tuple]) -> list[tuple]:
    lines = [
        f"{organization},{professional},{cohort},{ts.isoformat(timespec='seconds')},{event_type}"
        for organization, professional, cohort, ts, event_type, *_ in events
        if ts and cohort in COHORTS[:5] and '"' not in f"{organization}{professional}"
    ]
    valid_exports = ["\n".join([_HEADER, *lines[part::6]]) for part in range(3)]
    files = [
        (f"export-{n}.csv", text)
        for n, text in enumerate([*EDGE_CASE_EXPORTS, *valid_exports])
    ]
    uploads = [
        *files,
        *files[:2],
        files[9],
        files[-1],
        files[-1],
        ("renamed.csv", valid_exports[0]),
    ]
    return [
        (n, name, datetime(2024, 1, rng.randint(1, 2)), text)
        for n, (name, text) in enumerate(uploads)
    ]


def _generate_registry_files(rng: random.Random, runs: list[tuple]) -> list[tuple]:
    def make_token_map(ids: list[str]) -> dict[str, str]:
        return {
            original_id: f"{rng.choice('aaab')}-{original_id}"
            for original_id in ids
            if rng.random() < 0.7
        }

    def make_valid_registry() -> str:
        return json.dumps(
            {
                "organizations": make_token_map(EDGE_CASE_IDS),
                "professionals": make_token_map(PROFESSIONALS[85:95]),
            },
            indent=2,
        )

    run_ids = [99, *(run[0] for run in runs[2:])]
    contents = [
        *EDGE_CASE_REGISTRY_FILES,
        *(make_valid_registry() for _ in run_ids[len(EDGE_CASE_REGISTRY_FILES) :]),
    ]
    rng.shuffle(contents)
    return list(zip(run_ids, contents))


def _generate_trace_requests(rng: random.Random, tokens: list[str]) -> list[tuple]:
    requested_tokens = [None, "", "p-token", "\N{NBSP}p-token-1", *tokens, *tokens[:5]]
    requested_tokens += [f" \t{token.upper()}\r\n" for token in rng.sample(tokens, 20)]
    return [
        (n, datetime(2024, 1, 1), token) for n, token in enumerate(requested_tokens)
    ]
