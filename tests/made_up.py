"""Generators for small test tables with edge cases. All texts, names and malformed records are synthetic."""

from __future__ import annotations

import csv
import io
import itertools
import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfwise.sources.review_csv import HEADER
from shelfwise.sources.schemas import RELATIONS, REVIEW_FIELDS, SITE_LOG_FIELDS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_REVIEW_ARROW_FIELDS = [
    (name, _ARROW_TYPES[sql_type]) for name, sql_type in REVIEW_FIELDS.items()
]
_RAW_ARROW_FIELDS = [("file_name", pa.string()), ("raw_text", pa.string())]
SCHEMAS = {
    "reviews": _REVIEW_ARROW_FIELDS,
    "products": [
        *((name, pa.string()) for name in ("asin", "title", "brand")),
        ("price", pa.float64()),
        *((name, pa.string()) for name in ("description", "image_url")),
        ("categories", pa.list_(pa.list_(pa.string()))),
        ("related", pa.struct([(name, pa.list_(pa.string())) for name in RELATIONS])),
        ("sales_rank", pa.map_(pa.string(), pa.int64())),
        ("corrupt_record", pa.string()),
    ],
    "review_records": [("record_no", pa.int64()), *_RAW_ARROW_FIELDS],
    "product_lines": [("line_no", pa.int64()), *_RAW_ARROW_FIELDS],
    "review_changes": [
        ("change_id", pa.int64()),
        ("op", pa.string()),
        ("changed_at", pa.timestamp("us", "UTC")),
        *_REVIEW_ARROW_FIELDS,
    ],
    "review_dump": [("line_no", pa.int64()), *_RAW_ARROW_FIELDS],
    "site_log": [
        (name, _ARROW_TYPES[sql_type]) for name, sql_type in SITE_LOG_FIELDS.items()
    ],
    "search_phrases": [("search_id", pa.int64()), ("phrase", pa.string())],
    "events": [
        ("event_id", pa.int64()),
        ("ts", pa.timestamp("us")),
        ("user_id", pa.int64()),
        ("event_type", pa.string()),
        ("value", pa.float64()),
        ("props", pa.string()),
    ],
}

SECONDS_PER_DAY = 86_400
ASINS = [f"B{number:02d}" for number in range(30)]
EDGE_CASE_ASINS = [None, "", "b01", "B01 ", "Ｂ", "\U0001d401"]
WORDS = "the a plot hero dull great slow map dragon moon tea ship 42 it's day-to-day vol_2 GREAT Plot".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "!!!",
    "NULL",
    "\\N",
    " two  spaces ",
    "tab\tand\nline\r\nbreaks\x0b\x0c",
    'say "hi", ok',
    '"',
    '""',
    "ends in a backslash\\",
    'back\\"slash',
    "lone\rreturn",
    "# not a comment",
    "café no break Kelvin ÉCOLE 書 \U0001f4da",
]
# All strings of up to four characters built from CSV special characters, a space and a letter.
CSV_ESCAPING_TEXTS = [
    "".join(chars)
    for size in range(5)
    for chars in itertools.product('",\\\n\r a', repeat=size)
]
EDGE_CASE_VOTES = [
    None,
    "",
    "[3, 2]",
    "[1,2]",
    "[1, 2]\n",
    "[-1, 2]",
    "[007, 010]",
    "[1, 1234567890]",
    "[9, 999999999]",
]
EDGE_CASE_PRICES = [None, 0.0, -0.0, -1.0, math.nan, math.inf, -math.inf, 1e-60, 250.0]
CATEGORY_PATHS = [
    ["Books", "Fantasy", "Dragons"],
    ["Books", "Fantasy"],
    ["Books", "Travel"],
    ["Books", "Poetry"],
    ["Books > Travel"],
    ["Books", None],
    ["Books"],
    [""],
    [],
    None,
]
EDGE_CASE_RECORDS = [
    "",
    " ",
    HEADER,
    '7,B01,"too few,\n\non several lines"',
    "7,B01,,5,one,too,many,fields,in,1,here",
    "7,B01,,5,a trailing comma,,,,,1,",
    "row7,B01,,5,a word for an id,,,,,1",
    ',B01,,5,"no id, ""at"" all",,,,,1',
    " 7,B01,,5,a padded id,,,,,1",
    "9223372036854775808,B01,,5,an id that does not fit,,,,,1",
    "-8,B01,,five,words for numbers,,,,,soon",
    "9,B02,,2147483648,stars that do not fit,,,,,1.5",
    '"10","B02","",5,"",,,,,',
    '11,B03,"[0, 0]",4,"broken off in the middle of a fi',
    ",,,,,,,,,",
]
EDGE_CASE_LINES = [
    "",
    " ",
    "{}",
    "null",
    "plain words",
    "[{'asin': 'B01'}]",
    "{'asin': 'B01'} and more",
    "{'asin': 'B01'}, {'asin': 'B02'}",
    "{'asin': 'B01', 'pri",
    "{asin: 'B04', price: 4}",
    "{'asin': 'B01', 'title': 'caf\\xe9'}",
    "{'asin': 'B05', 'title': 'it\\'s caf\\u00e9 \\ud83d\\udcda', 'price': 3, 'description': ' \\u66f8\\n'}",
    "{'asin': 'B01', 'price': 'free'}",
    "{'asin': 'B01', 'price': '1.5'}",
    "{'asin': 'B01', 'price': 'NaN'}",
    "{'asin': 17}",
    "{'asin': 'B01', 'title': {'main': 'nested'}}",
    "{'asin': 'B01', 'categories': ['flat']}",
    "{'asin': 'B01', 'categories': [['Books', 7]]}",
    "{'asin': 'B01', 'related': {'also_bought': [1]}}",
    "{'asin': 'B01', 'salesRank': {'Books': 1.5}}",
    "{'asin': '', 'price': 2.5}",
    "{'price': 1.0, 'pages': 12, 'a.b c': true, 'ASIN': null, 'huge': 99999999999999999999}",
    "{'asin': 'B06', 'pages': 'twelve', 'weight': 100.0, 'extra': {'deep': {'er': 1}}, 'related': {'other': 1}}",
    "{'asin': 'B07', 'twice': 'first', 'twice': 2}",
]


def write_tables(output_dir: Path, **rows: list[dict]) -> str:
    """Write every table to ``output_dir`` as Parquet. Tables omitted from ``rows`` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, fields in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def create_table_df(spark, table_name: str, rows: list[dict]):
    """Create a DataFrame with the given table's schema. Columns missing from a row are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))
    )


def generate_tables(seed: int = 5) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    reviews = [
        review(rng, index + (2**33 if index > 380 else 0)) for index in range(400)
    ]
    reviews += [
        {**rng.choice(reviews), "review_id": 500 + index} for index in range(15)
    ]
    phrases = [
        None,
        "",
        "?!",
        "the",
        "Dragon dragon MOON",
        "moon dragon",
        "unheard",
        "tea series3",
        "it's",
    ]
    return {
        "reviews": reviews,
        "products": _generate_products(rng),
        "review_records": _generate_raw_records(rng),
        "product_lines": _generate_raw_json_lines(rng),
        "review_changes": _generate_changes(rng),
        "search_phrases": [
            {"search_id": search_id, "phrase": phrase}
            for search_id, phrase in enumerate(phrases)
        ],
        "events": _generate_events(rng),
        "review_dump": _generate_dump_lines(rng),
        "site_log": _generate_site_log(rng, reviews),
    }


def review(rng: random.Random, review_id: int) -> dict:
    """Generate a review with skewed keys: one book and one reviewer each account for about a third of reviews."""
    asin = _maybe_edge_case(
        rng,
        EDGE_CASE_ASINS,
        ASINS[0] if rng.random() < 0.35 else rng.choice(ASINS[:27]),
    )
    words = WORDS + 6 * [
        f"series{ASINS.index(asin) // 3}" if asin in ASINS else "unlisted"
    ]
    unix_time = (
        rng.choice([16_790, 17_160, 17_890]) + rng.randrange(90)
    ) * SECONDS_PER_DAY + rng.choice([0, 0, 1, SECONDS_PER_DAY - 1])
    unix_time = _maybe_edge_case(rng, [None, 0, -1], unix_time)
    date = datetime.fromtimestamp(unix_time or 0, timezone.utc)
    text = _maybe_edge_case(
        rng,
        ["Best. Book ever", "best book, EVER!"],
        " ".join(rng.choices(words, k=rng.randint(1, 25))),
    )
    return {
        "review_id": review_id,
        "asin": asin,
        "helpful": _maybe_edge_case(
            rng, EDGE_CASE_VOTES, f"[{rng.randrange(3)}, {rng.randrange(5)}]"
        ),
        "overall": _maybe_edge_case(rng, [None, -1, 0, 10], rng.randint(1, 5)),
        "review_text": _maybe_edge_case(rng, EDGE_CASE_TEXTS, text, 0.25),
        "review_time": _maybe_edge_case(
            rng,
            [None, "02 30, 2016", "null null, null"],
            f"{date:%m} {date.day}, {date.year}",
        ),
        "reviewer_id": _maybe_edge_case(
            rng,
            [None, "", "r0"],
            "R0" if rng.random() < 0.35 else f"R{rng.randrange(25)}",
        ),
        "reviewer_name": rng.choice(EDGE_CASE_TEXTS),
        "summary": rng.choice(EDGE_CASE_TEXTS),
        "unix_review_time": unix_time,
    }


def csv_record(row: dict) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(row.get(name) for name in REVIEW_FIELDS)
    return buffer.getvalue().removesuffix("\r\n")


def _maybe_edge_case(
    rng: random.Random, edge_cases: list, default, probability: float = 0.12
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_product(rng: random.Random, asin: str | None) -> dict:
    target_asins = [*ASINS, *EDGE_CASE_ASINS, "X1", "X2"]
    related = {
        name: _maybe_edge_case(
            rng, [None], rng.choices(target_asins, k=rng.randrange(4))
        )
        for name in RELATIONS
    }
    related["bought_together"] = rng.choices(target_asins, k=rng.random() < 0.4)
    rank_categories = rng.sample(
        ["Books", "Audio & Spoken", "a.b", ""], rng.randrange(3)
    )
    return {
        "asin": asin,
        "title": rng.choice(EDGE_CASE_TEXTS),
        "brand": _maybe_edge_case(rng, ["Quill"], None),
        "price": _maybe_edge_case(
            rng,
            EDGE_CASE_PRICES,
            rng.choice([0.99, 0.99, 2.99, 4.5, 7.0, 9.99, 12.25]),
            0.3,
        ),
        "description": rng.choice(EDGE_CASE_TEXTS),
        "image_url": _maybe_edge_case(rng, [None], "covers/a.jpg"),
        "categories": _maybe_edge_case(
            rng, [None], rng.choices(CATEGORY_PATHS, k=rng.randrange(3))
        ),
        "related": _maybe_edge_case(rng, [None], related),
        "sales_rank": _maybe_edge_case(
            rng,
            [None],
            {
                name: _maybe_edge_case(rng, [None], rng.randrange(9))
                for name in rank_categories
            },
        ),
    }


def _generate_products(rng: random.Random) -> list[dict]:
    listed_asins = [asin for asin in ASINS if asin not in ("B05", "B11")]
    products = [
        _generate_product(rng, asin)
        for asin in [*listed_asins, *EDGE_CASE_ASINS, *rng.choices(listed_asins, k=12)]
    ]
    return [*products, *rng.sample(products, 5), {"corrupt_record": "{'asin': 'B"}]


def _generate_raw_records(rng: random.Random) -> list[dict]:
    texts = [csv_record(review(rng, rng.randrange(340, 480))) for _ in range(150)]
    texts += [*rng.sample(texts, 10), *EDGE_CASE_RECORDS]
    rng.shuffle(texts)
    files = {
        "a.csv": [HEADER, *texts[:60], '12,B03,"[0, 0]",4,"cut off at the end of a fi'],
        "b b.csv": [HEADER, *texts[60:120]],
        "c.csv": [HEADER, *texts[120:], *texts[:3]],
        "header only.csv": [HEADER],
    }
    indexed_records = enumerate(
        (name, text) for name, content in files.items() for text in content
    )
    return [
        {"record_no": record_no, "file_name": name, "raw_text": text}
        for record_no, (name, text) in indexed_records
    ]


def _generate_raw_json_lines(rng: random.Random) -> list[dict]:
    json_keys = {"image_url": "imUrl", "sales_rank": "salesRank"}
    products = [
        _generate_product(rng, asin)
        for asin in [*ASINS[:20], "N1", "N2", *rng.choices(ASINS[:20], k=6)]
    ]
    texts = [
        json.dumps(
            {json_keys.get(name, name): value for name, value in product.items()}
        )
        for product in products
    ]
    texts += [*rng.sample(texts, 3), *EDGE_CASE_LINES]
    rng.shuffle(texts)
    return [
        {"line_no": n, "file_name": f"{n // 25}.json", "raw_text": text}
        for n, text in enumerate(texts)
    ]


def _generate_changes(rng: random.Random) -> list[dict]:
    changes = []
    for change_id in range(160):
        op = rng.choice(["insert", "update", "delete"])
        review_id = _maybe_edge_case(rng, [7], rng.randrange(320, 400), 0.2)
        changed_at = datetime(2021, 1, 1, tzinfo=timezone.utc) + timedelta(
            hours=rng.randrange(6)
        )
        values = {"review_id": review_id} if op == "delete" else review(rng, review_id)
        changes.append(
            {"change_id": change_id, "op": op, "changed_at": changed_at, **values}
        )
    return changes + rng.sample(changes, 15)


def _generate_events(rng: random.Random) -> list[dict]:
    events = [
        {
            "event_id": rng.randrange(50),
            "ts": _maybe_edge_case(
                rng, [None], datetime(2024, 1, 1) + timedelta(hours=rng.randrange(70))
            ),
            "user_id": _maybe_edge_case(rng, [None], rng.randrange(5)),
            "event_type": _maybe_edge_case(rng, [None], rng.choice(["view", "click"])),
            "value": 1.5,
            "props": _maybe_edge_case(rng, [None, '{"k": '], '{"k": 1}'),
        }
        for _ in range(60)
    ]
    return events + events[:8]


def _generate_dump_lines(rng: random.Random) -> list[dict]:
    records = [
        *(csv_record(review(rng, review_id)) for review_id in range(80)),
        *EDGE_CASE_RECORDS,
    ]
    rng.shuffle(records)
    files = {
        "dump.csv": [HEADER, *records],
        "reordered.csv": [
            'ReviewText,format,"ASIN",,overall',
            '"two\nlines",x,B01,1,5',
            "too,few",
            '5" disk,,B02,2,',
        ],
        "repeats.csv": [",asin,reviewText,ASIN", "3,B01,text,B02"],
        "no text.csv": [",asin,body", "4,B01,text"],
        "no header.csv": ['5,B01,"text'],
    }
    lines = [
        (name, line)
        for name, content in files.items()
        for line in "\n".join(content).split("\n")
    ]
    return [
        {"line_no": n * n, "file_name": name, "raw_text": line}
        for n, (name, line) in enumerate(lines)
    ]


def _generate_site_log(rng: random.Random, reviews: list[dict]) -> list[dict]:
    """Generate event sequences around reviews, with tied timestamps and gaps on either side of 30 minutes.

    The data is skewed: one visitor accounts for about a third of the events.
    """
    events = []
    for source_review in rng.choices(reviews[:60], k=150):
        visitor_id = _maybe_edge_case(rng, [None, 2**40], max(0, rng.randint(-10, 20)))
        unix_time = (
            (source_review["unix_review_time"] or 0)
            - rng.choice([-1, 0, 0, 1, 29, 30, 31]) * SECONDS_PER_DAY
            - 600
        )
        for _ in range(rng.randint(1, 9)):
            unix_time += rng.choice([0, 0, 0.5, 60, 60, 1799, 1800])
            event = {
                "logged_at": _maybe_edge_case(
                    rng, [None], datetime.fromtimestamp(unix_time, timezone.utc), 0.03
                ),
                "event_type": _maybe_edge_case(
                    rng,
                    [None, "", "VIEW"],
                    rng.choice(["search", "view", "view", "review"]),
                ),
                "visitor_id": visitor_id,
                "reviewer_id": _maybe_edge_case(
                    rng, [None], source_review["reviewer_id"], 0.6
                ),
                "asin": _maybe_edge_case(rng, [None, "B02"], source_review["asin"]),
                "referrer": rng.choice([None, "search", "related"]),
                "status": rng.choice([None, 200, 499, 500, 599, 600]),
                "millis": _maybe_edge_case(
                    rng, [None, -1, 0, 2**31 - 1], rng.randrange(40, 400)
                ),
            }
            events.append(event)
    events = [
        {"event_id": event_id, **event}
        for event_id, event in zip(rng.sample(range(10**4), len(events)), events)
    ]
    return events + rng.sample(events, 40)
