"""Generate a small archive of synthetic edge-case data for tests.

Values are sampled from short lists so that nulls, ties, duplicates and boundary values often
occur together.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from tests.support import to_epoch_ms, write_archive

NAMES = [
    None,
    "",
    "Ada",
    "ada",
    " Ada ",
    'Bo "B", Jr.',
    "Cy\\",
    "two\nlines",
    "Zoë",
    "😀",
    "ｚ",
    "#x",
]
CITIES = [None, "Oslo", "", "OSLO ", "Rome, Lazio", " "]
AMOUNTS = [None, 0.0, 0.005, 1.005, -2.675, 10.1, 5.25, 99999.99]
DAYS = [
    date(2024, 12, 30),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 1, 9),
    date(2025, 1, 31),
]
TRACKS = [
    ("Kit", "One", 200.5),
    ("Kit", "One", 201.5),
    ("Kit", 'Two "b" \\', 60.0),
    ("Zoë", "Café", 86400.0),
    ("😀", "", 0.0),
    ("ｚ", "Six", 0.5),
    ("", "Seven", 1800.0),
]
MISMATCHED_TRACKS = [
    (" KIT ", "one", 201.0),
    ("Zoë", "Café", 86402.0),
    ("Kit", "One", 7.0),
]
EVENT_GAPS_MS = [0, 1, 250, 30_000, 100_250, 1_800_000, 1_800_001, 3_600_000, 3_600_001]

CSV_VALUES = {
    "id": ["1", "2", "002", "+3", '"1"', ""] * 6
    + ["1.0", " 1", "x", "9223372036854775808"],
    "text": ["Ada", " Ada ", '"a,""b"""', '""', "", "Zoë"] * 4
    + ['"open', 'st"ray', '"a"b'],
    "number": ["1.005", "-2", ".5", "1e2", "7.", ""] * 4 + ['"12,50"', "NaN", "1d"],
    "date": ["2025-02-01", "2024-02-29", ""] * 6 + ["2025-02-30", "2025-2-1"],
}
CSV_COLUMNS = {
    "customer_lo": ["id", "text", "text", "id", "id"],
    "customer_ny": ["id", "text", "text", "id", "id"],
    "salesman_lo": ["id", "text", "text", "number"],
    "salesman_ny": ["id", "text", "text", "number"],
    "orders": ["id", "number", "date", "id", "id"],
}


def write_edge_case_archive(folder: Path, seed: int = 1) -> str:
    """Write the edge-case archive and return its path."""
    rng = random.Random(seed)

    def generate_rows(count: int, *column_values: list) -> list[tuple]:
        rows = [
            tuple(rng.choice(values) for values in column_values) for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 4)

    customer_ids = [None, -1, 2**40, *range(14)]
    salesman_ids = [None, *range(6)]
    customer_values = (customer_ids, NAMES, CITIES, [None, 100, 200], salesman_ids)
    salesman_values = (salesman_ids, NAMES, CITIES[:3], [None, 0.1, 0.12])
    customers = generate_rows(20, *customer_values)
    salesmen = generate_rows(10, *salesman_values)
    order_ids = [None, -5, 2**62, *range(40)]
    snapshot_values = (
        customer_ids[:7],
        [None, "", "Ada"],
        CITIES[:2],
        [None, 100],
        [1],
        ["lo", "ny"],
        DAYS,
    )
    markers = [
        "2025-02-01.csv",
        "2025-02-03.csv",
        "2025-02-09.csv",
        "2025-2-2.csv",
        "2025-02-30.csv",
    ]
    arrival_time = datetime(2025, 2, 3, 23, 59, tzinfo=timezone.utc)
    return write_archive(
        folder,
        customer_lo=customers[:12],
        customer_ny=customers[12:],
        salesman_lo=salesmen[:6],
        salesman_ny=salesmen[6:],
        retail_orders=generate_rows(
            160,
            order_ids,
            AMOUNTS,
            [None, *DAYS],
            customer_ids[:14],
            [9, *salesman_ids],
            DAYS,
        ),
        customer_snapshots=generate_rows(40, *snapshot_values),
        song_data=_generate_songs(rng),
        log_data=_generate_log_events(rng),
        csv_lines=_to_numbered_lines(_generate_csv_files(rng)),
        json_lines=_to_numbered_lines(_generate_json_files(rng)),
        arrival_markers=[(f"source/dummy_{name}", arrival_time) for name in markers],
    )


def _generate_songs(rng: random.Random) -> list[dict]:
    songs = []
    for index, (artist, title, duration) in enumerate(
        [*TRACKS, (None, None, None)] * 4
    ):
        songs.append(
            dict(
                song_id=rng.choice([None, "", *[f"S{index % 8}"] * 5]),
                title=title,
                artist_id=rng.choice([None, "", "007", "A/B=c", "AR1", "AR1"]),
                year=rng.choice([None, 0, 2001]),
                duration=duration,
                artist_name=artist,
                artist_location=rng.choice([None, "", "Oslo", "Rome"]),
                artist_latitude=rng.choice([None, -0.1, 90.0, 90.5, 59.9]),
                artist_longitude=rng.choice([None, -180.0, 10.7, 10.7]),
                shard=rng.choice(["A/A/A", "A/B/C"]),
                file_date=rng.choice(DAYS),
            )
        )
    return songs + songs[:5]


def _generate_log_events(rng: random.Random) -> list[dict]:
    start_times = [
        to_epoch_ms("2024-12-31 23:00"),
        to_epoch_ms("2025-01-05 23:59"),
        to_epoch_ms("2024-03-10 02:00"),
        -3_600_500,
    ]
    pages = ["NextSong"] * 12 + [
        None,
        "nextsong",
        "Home",
        "Plans",
        "Plans",
        "Subscribe",
        "Subscribe",
    ]
    events = []
    for index in range(70):
        ts = rng.choice(start_times)
        session_id = rng.choice([None, 0, *[index] * 8])
        user_id = rng.choice([None, "", "7", "007", "😀", "ｚ", "8", "9", str(index)])
        for _ in range(rng.randint(1, 14)):
            artist, title, length = rng.choice(
                [*TRACKS * 3, *MISMATCHED_TRACKS, (None, "One", None)]
            )
            epoch_offset = timedelta(
                days=ts // 86_400_000 + rng.choice([0, 0, 0, 1, 3, 3, 4, -1])
            )
            event = dict(
                ts=rng.choice([None, *[ts] * 20]),
                page=rng.choice(pages),
                userid=user_id,
                firstname=rng.choice([None, "", "Lee"]),
                lastname=rng.choice([None, "Roe"]),
                gender=rng.choice([None, "F"]),
                level=rng.choice([None, "free", "free", "paid"]),
                artist=artist,
                song=title,
                length=length,
                sessionid=session_id,
                useragent=rng.choice([None, "", '"ua"\n']),
                file_date=date(1970, 1, 1) + epoch_offset,
            )
            duplicate = event | dict(
                file_date=event["file_date"] + timedelta(rng.choice([0, 2, 30]))
            )
            events += [event, duplicate] if rng.random() < 0.2 else [event]
            ts += rng.choice(EVENT_GAPS_MS)
    return events


def _generate_csv_files(rng: random.Random) -> dict[tuple[str, date], list[str]]:
    day_by_folder = {
        "2025-02-01/b 0+%41": 1,
        "2025-02-02/b0": 2,
        "2025-02-03": 3,
        "undated": 3,
    }
    day_by_folder |= {"2025-02-01/_retry": 1, "2025-02-03/.late/~shown~b": 3}
    files = {}
    for folder, day in day_by_folder.items():
        for feed, column_types in CSV_COLUMNS.items():
            lines = [
                ",".join(rng.choice(CSV_VALUES[dtype]) for dtype in column_types)
                for _ in range(16)
            ]
            header = rng.choice(
                [",".join(column_types), ",".join(column_types), lines[0], "", '"open']
            )
            malformed_lines = ["", "  ", lines[0] + ",extra", "1,2"]
            body = lines[:1] if day == 2 else lines[:8] + malformed_lines + lines[6:]
            files[f"source/{folder}/{feed}.csv", date(2025, 2, day)] = [header, *body]
    order_lines = ["order_id,flag", "1,1.5,2025-02-01,1,1", "3000000000,TRUE"]
    for unexpected_path in [
        "archive/orders.csv",
        "source/a/orders.csv.tmp",
        "source/a/ORDERS.csv",
    ]:
        files[unexpected_path, date(2025, 2, 1)] = order_lines
    files["source/.x.csv", date(2025, 2, 1)] = ["\ufeffa,b", "\ufeff1,2"]
    return files | {
        ("source/2025-02-03/b1/orders.csv", date(2025, 2, 3)): order_lines[:1]
    }


def _generate_json_files(rng: random.Random) -> dict[tuple[str, date], list[str]]:
    def to_fuzzed_json(record: dict, numeric_fields: list[str]) -> str:
        type_mismatch = {
            rng.choice(numeric_fields): rng.choice(["12", 1.5, 2**63, True, [1], None])
        }
        extra_fields = {"tags": [1, {"ts": "x"}], "Ts": "", "é": {}}
        record = record | rng.choice([{}, {}, {}, type_mismatch, extra_fields])
        text = json.dumps(record, ensure_ascii=rng.random() < 0.5)
        return rng.choice(
            [*[text] * 16, f" {text} ", text[:-3], "", "null", f"[{text}]", "{}"]
        )

    def generate_song_lines() -> list[str]:
        records = [
            dict(
                song_id=rng.choice(["S1", 5]),
                artist_name=artist,
                title=title,
                duration=duration,
            )
            for artist, title, duration in TRACKS
        ]
        return [
            to_fuzzed_json(record, ["year", "duration", "artist_longitude"])
            for record in records
        ]

    def generate_play_lines() -> list[str]:
        records = [
            dict(
                ts=to_epoch_ms("2025-02-01") - rng.randint(0, 3),
                page="NextSong",
                artist=artist,
                song=title,
            )
            | dict(length=length, userId=rng.choice(["7", 7, "", None, False]))
            for artist, title, length in TRACKS * 4
        ]
        return [
            to_fuzzed_json(record, ["ts", "length", "sessionId"]) for record in records
        ]

    generator_by_path = {
        "song-data/A/A/A/a.json": generate_song_lines,
        "song-data/A/B/C/b c.json": generate_song_lines,
        "song-data/A/shallow.json": generate_song_lines,
        "log-data/a.json": generate_play_lines,
        "log-data/b.json": generate_play_lines,
        "log-data/_x.json": generate_play_lines,
        "log-data/held/c.json": generate_play_lines,
        "log-data/d.json.tmp": generate_play_lines,
        "orders/e.json": generate_play_lines,
    }
    return {
        (f"source/{path}", date(2025, 2, 1 + index % 3)): generate_lines()
        for index, (path, generate_lines) in enumerate(generator_by_path.items())
    }


def _to_numbered_lines(files: dict[tuple[str, date], list[str]]) -> list[tuple]:
    return [
        (path, line_no, line, file_date)
        for (path, file_date), lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
