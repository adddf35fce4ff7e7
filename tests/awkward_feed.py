"""A small synthetic test feed dominated by edge cases.

Timestamps are coarse-grained, so ties and exact boundary values are frequent. The data is skewed towards one
source, one story and one record. The four days span the start of daylight saving in the test session's time zone.
"""

import datetime
import json
import random
from itertools import product

START = datetime.datetime(2024, 3, 8, 22, 0)
SOURCES = [
    "wire",
    "wire",
    "wire",
    "post",
    "Post",
    " post",
    'a, "b"',
    "été",
    "herald",
    "bugle",
    "null",
    "",
    None,
]
CATEGORIES = [
    "civic",
    "civic",
    "economy",
    "Civic",
    "abroad ",
    "economy.bonds",
    'a,\n"b\\',
    "nan",
    "",
    None,
]
PREFIXES = [
    "",
    "",
    "",
    "BREAKING: ",
    "Urgently ",
    "developing ",
    " exclusive ",
    "x\nURGENT ",
    "[Video] ",
    "live: ",
]
WORDS = "ferry canal strike vote null nan the new of up won't café İstanbul данные covid-19 harbour".split()
BIG_STORY = "Harbour pilots strike over canal dredging"
LONG_WORDS = ["".join(letters) for letters in product("klmnop", repeat=3)]


def _random_text(rng: random.Random) -> str | None:
    roll = rng.random()
    if roll < 0.06:
        return rng.choice([None, "", "  ", "404 ?!", "the new", "solitary"])
    if roll < 0.4:
        return rng.choice(PREFIXES) + rng.choice(
            [BIG_STORY, BIG_STORY.upper(), f"{BIG_STORY}, again"]
        )
    if roll < 0.6:
        start = rng.randrange(40)
        return rng.choice(PREFIXES) + " ".join(LONG_WORDS[start : start + 5])
    return rng.choice(PREFIXES) + " ".join(rng.choices(WORDS, k=rng.randint(1, 7)))


def headlines(seed: int = 7, count: int = 700) -> list[dict]:
    rng, records = random.Random(seed), []
    for i in range(count):
        day = rng.randrange(3)
        minute = rng.choice([rng.randrange(240), 10 * rng.randrange(24), 239])
        ingest_time = START + datetime.timedelta(
            days=day, minutes=minute, milliseconds=rng.choice([0, 0, 0, 1, 20_000])
        )
        lag = datetime.timedelta(
            minutes=rng.choice([0, 0, 0, 0, 1, 2, 3, 30, 60, 1500, 3000, -1])
        )
        event_time = rng.choice(
            [(ingest_time - lag).replace(microsecond=0)] * 30
            + [None, datetime.datetime(2000, 1, 1)]
        )
        records.append(
            {
                "id": rng.choice(
                    [f"id-{i}"] * 8 + [f"id-{rng.randrange(20)}", "", None]
                ),
                "timestamp": event_time,
                "source": rng.choice(SOURCES),
                "category": rng.choice(CATEGORIES),
                "headline": _random_text(rng),
                "url": rng.choice(
                    ["https://example.org/a", "https://example.org/b", None]
                ),
                "ingest_time": ingest_time,
            }
        )
    for row in records[:7]:
        row["headline"] = " ".join(rng.sample(LONG_WORDS, 150))
    records.append(dict.fromkeys(records[0]) | {"ingest_time": START})
    redelivered = [
        row | {"ingest_time": row["ingest_time"] + datetime.timedelta(minutes=90)}
        for row in records[20:60]
    ]
    hot_key_duplicates = [
        records[10] | {"id": "hot", "headline": f"URGENT {BIG_STORY}"}
    ] * (count // 4)
    return records + redelivered + hot_key_duplicates


# Deliberately malformed or unusual lines.
MALFORMED_FEED_LINES = [
    "",
    "   ",
    "{}",
    "not json",
    "null",
    '[{"id": "in an array"}]',
    '{"id": "cut", "source": "wire", "headl',
    '{"id": "followed"} by text',
    '{"id": 4, "timestamp": 1709935200, "meta": {"source": "inner"}}',
    '{"id": "a", "timestamp": "1709935200"}',
    '{"id": "b", "timestamp": "2024-03-09T01:00:00.250+03:00", "headline": "caf\\u00e9 vote"}',
    '{"id": "c", "timestamp": "2024-03-08T22:00:00", "source": ""}',
    '{"id": "d", "timestamp": "", "Source": "wrong case"}',
    '{"id": "e", "timestamp": "2024-02-30T10:00:00Z"}',
]


def feed_lines() -> list[tuple]:
    lines = [
        (line, START + datetime.timedelta(minutes=5)) for line in MALFORMED_FEED_LINES
    ]
    for row in headlines(seed=8, count=200):
        record = row | {
            "timestamp": row["timestamp"] and f"{row['timestamp'].isoformat()}Z"
        }
        ingest_time = record.pop("ingest_time")
        lines.append(
            (json.dumps(record, ensure_ascii=len(lines) % 2 == 0), ingest_time)
        )
    lines.append(("", START + datetime.timedelta(days=9)))
    return [
        (i, i // 5, i % 5 + 1, line, ingest_time)
        for i, (line, ingest_time) in enumerate(lines)
    ]


def snapshot_lines() -> list[tuple]:
    def format_window_row(start: str, other_fields: str) -> str:
        return f"{start},{start},{other_fields}"

    ten_am = "2024-03-01T10:00:00.000Z"
    midnight = "2024-03-02T00:00:00.000Z"
    header = "window_start,window_end,category,count"
    source_lines = [
        "source,headline_count",
        '"a, \\"b\\"",9',
        ",9",
        '"",9',
        " padded ,8",
        "cut off",
        "x,1.5",
        "y,2,3",
    ]
    # Some rows are deliberately truncated or malformed.
    files = {
        (1, "by_source", "part-0.csv"): source_lines
        + [f"s{i},{i % 3}" for i in range(12)],
        (1, "by_source", "copy.csv"): ["source,headline_count", "stray,99"],
        (1, "trending_keywords", "part-0.csv"): [
            "word,freq",
            "null,4",
            "nan,4",
            "ferry,4",
            "ferry,4",
            "canal,",
        ],
        (1, "by_window", "part-0.csv"): [
            header,
            format_window_row(ten_am, "civic,2"),
            format_window_row(ten_am, ",5"),
            format_window_row("2024-03-01T10:01:00.000Z", '"",1'),
            format_window_row(midnight, "economy.bonds,1"),
            format_window_row("2024-03-02T10:00:00.000Z", "civic,7"),
            format_window_row("yesterday", "civic,7"),
            format_window_row(midnight, "civic"),
        ],
        (1, "by_window", "part-1.csv"): [
            header,
            format_window_row("2024-03-01T13:00:00.000+03:00", "civic,3"),
        ],
        (2, "by_window", "part-0.csv"): [
            header,
            format_window_row(ten_am, "civic,1"),
            f"{midnight},unreadable,Civic,4",
        ],
        (3, "by_source", "part-0.csv"): ["source,headline_count"],
        (4, "by_window", "_unfinished.csv"): [
            header,
            format_window_row(ten_am, "civic,50"),
        ],
    }
    lines = [
        (*file_key, datetime.datetime(2024, 3, 30 - 7 * file_key[0]), line_no, line)
        for file_key, content in files.items()
        for line_no, line in enumerate(content, start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def watch_terms() -> list[tuple]:
    markers = [
        "LIVE",
        "live:",
        "live:",
        "[video]",
        ".*",
        " exclusive",
        "fer_y",
        "",
        None,
    ]
    words = [
        "ferry",
        "Ferry",
        "strike, canal and the vote",
        " null  null ",
        "the new",
        "unheard",
        "",
        None,
    ]
    terms = [("marker", term) for term in markers] + [("words", term) for term in words]
    return [(i, None if i % 4 == 0 else "desk", *term) for i, term in enumerate(terms)]


def tables() -> dict[str, list]:
    return {
        "headlines": headlines(),
        "feed_lines": feed_lines(),
        "snapshot_lines": snapshot_lines(),
        "watch_terms": watch_terms(),
    }
