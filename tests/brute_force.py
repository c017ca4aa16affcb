"""Pure Python reference implementations of the parsing and hashing rules, used to validate the Spark jobs."""

from __future__ import annotations

import csv
import io
import json
import math
import re
import statistics
from collections import Counter, defaultdict
from functools import cache

import pyarrow.parquet as pq

from shelfwise.sources.review_csv import HEADER
from shelfwise.sources.schemas import RELATIONS, REVIEW_FIELDS

_JSON_TOKEN_PATTERN = re.compile(
    r""""(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[A-Za-z_]\w*(?=\s*:)"""
)


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def integer(text: str | None, bits: int = 64) -> int | None:
    if (
        text
        and re.fullmatch("-?[0-9]+", text)
        and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
    ):
        return int(text)
    return None


def parse_csv_fields(raw_text: str) -> list[str | None]:
    try:
        return [
            field or None
            for field in next(
                csv.reader(io.StringIO(raw_text, newline=""), strict=True), []
            )
        ]
    except csv.Error:
        return []


def parse_review(raw_text: str) -> dict | None:
    fields = parse_csv_fields(raw_text)
    if len(fields) != 10 or integer(fields[0]) is None:
        return None
    review = dict(zip(REVIEW_FIELDS, fields))
    bit_widths = {"review_id": 64, "overall": 32, "unix_review_time": 64}
    return {
        **review,
        **{name: integer(review[name], bits) for name, bits in bit_widths.items()},
    }


def record_status(raw_text: str) -> str:
    return (
        "skipped"
        if raw_text in ("", HEADER)
        else "ok" if parse_review(raw_text) else "rejected"
    )


def split_csv_records(content: str) -> list[str]:
    """Split CSV content into records, grouping lines only when they match the header's field count."""
    field_pattern = r'(?:"(?:[^"]|"")*+"|(?!")[^,\n]*+)'
    num_fields = max(len(parse_csv_fields(content.partition("\n")[0])), 1)
    return re.findall(
        rf"({field_pattern}(?:,{field_pattern}){{{num_fields - 1}}}\r*|[^\n]*)\n",
        content,
    )


def parse_json_object(raw_text: str, allow_unquoted_keys: bool = False) -> dict | None:
    def normalise_token(match: re.Match) -> str:
        token = match[0]
        if token[0] not in "'\"":
            return f'"{token}"' if allow_unquoted_keys else token
        return (
            '"'
            + re.sub(
                r'\\.|"',
                lambda part: {"\\'": "'", '"': '\\"'}.get(part[0], part[0]),
                token[1:-1],
            )
            + '"'
        )

    try:
        value = json.loads(_JSON_TOKEN_PATTERN.sub(normalise_token, raw_text))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_product(raw_text: str, allow_unquoted_keys: bool = False) -> dict | None:
    record = parse_json_object(raw_text, allow_unquoted_keys)
    schema = {
        "asin": str,
        "title": str,
        "brand": str,
        "price": (int, float),
        "description": str,
        "imUrl": str,
        "categories": [[str]],
        "related": dict,
        "salesRank": dict,
    }
    if record is None or not all(
        _matches_type(record.get(name), field_type)
        for name, field_type in schema.items()
    ):
        return None
    product = {name: record.get(name) for name in schema}
    if product["price"] is not None:
        product["price"] = float(product["price"])
    if product["related"] is not None:
        product["related"] = {name: product["related"].get(name) for name in RELATIONS}
    related_asins, ranks = (
        list((product[name] or {}).values()) for name in ("related", "salesRank")
    )
    return (
        product
        if _matches_type(related_asins, [[str]]) and _matches_type(ranks, [int])
        else None
    )


def read_delivered_reviews(data_dir: str) -> list[dict]:
    records = sorted(
        table(data_dir, "review_records"), key=lambda record: record["record_no"]
    )
    return [
        review for record in records if (review := parse_review(record["raw_text"]))
    ]


def read_delivered_products(data_dir: str) -> list[dict]:
    lines = sorted(table(data_dir, "product_lines"), key=lambda line: line["line_no"])
    return [product for line in lines if (product := parse_product(line["raw_text"]))]


def group_by_key(pairs) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def length(text: str | None) -> int:
    return len((text or "").split(" "))


def pearson(points: list[tuple[float, float]]) -> float | None:
    xs = [x for x, _ in points]
    ys = [y for _, y in points]
    return (
        statistics.correlation(xs, ys)
        if len(set(xs)) > 1 and len(set(ys)) > 1
        else None
    )


def terms(text: str | None) -> list[str]:
    return [term.lower() for term in re.findall("[A-Za-z0-9]+", text or "")]


def tfidf(reviews: list[dict]) -> list[tuple]:
    """Return (asin, term, tf, docs_with_term, idf, tfidf) rows."""
    books = group_by_key(
        (r["asin"], term)
        for r in reviews
        if r["asin"] is not None
        for term in terms(r["review_text"])
    )
    doc_freq = Counter(term for words in books.values() for term in set(words))
    idf = {term: math.log(len(books) / count) for term, count in doc_freq.items()}
    return [
        (
            asin,
            term,
            count / len(words),
            doc_freq[term],
            idf[term],
            count / len(words) * idf[term],
        )
        for asin, words in books.items()
        for term, count in Counter(words).items()
    ]


def catalogued(reviews: list[dict], products: list[dict]) -> list[dict]:
    product_asins = {product["asin"] for product in products} - {None}
    return [
        review
        for review in reviews
        if review["review_text"] is not None and review["asin"] in product_asins
    ]


def tokens(text: str) -> list[str]:
    parts = re.split(r"\s", text.lower(), flags=re.ASCII)
    while text and parts and not parts[-1]:
        parts.pop()
    return parts


@cache
def murmur3(token: str, seed: int = 42) -> int:
    """Return the signed 32-bit x86 MurmurHash3 of a token's UTF-8 bytes."""

    def rotate_left(value: int, bits: int) -> int:
        value %= 2**32
        return (value << bits | value >> (32 - bits)) % 2**32

    data, state = token.encode(), seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state - 2**32 if state >= 2**31 else state


def buckets(text: str, num_buckets: int) -> Counter:
    return Counter(murmur3(token) % num_buckets for token in tokens(text))


def compute_hashed_tfidf(
    corpus: list[dict],
    reviews: list[dict],
    keys: tuple[str, ...],
    num_buckets: int = 20,
) -> list[tuple]:
    """Return (*keys, bucket, token count, weight) rows for ``reviews``, with IDF fitted on ``corpus``."""
    doc_freq = Counter(
        bucket
        for review in corpus
        for bucket in buckets(review["review_text"], num_buckets)
    )
    return [
        (
            *(review[key] for key in keys),
            bucket,
            count,
            count * math.log((len(corpus) + 1) / (doc_freq[bucket] + 1)),
        )
        for review in reviews
        for bucket, count in buckets(review["review_text"], num_buckets).items()
    ]


def get_genres_by_asin(products: list[dict]) -> dict[str, str | None]:
    def extract_genre(product: dict) -> str | None:
        path = (product["categories"] or [None])[0] or []
        return path[1] if len(path) > 1 else None

    by_asin = group_by_key(
        (product["asin"], extract_genre(product))
        for product in products
        if product["asin"] is not None
    )
    return {
        asin: min(set(genres) - {None}, default=None)
        for asin, genres in by_asin.items()
    }


def _matches_type(value: object, expected_type) -> bool:
    if value is None:
        return True
    if isinstance(expected_type, list):
        return isinstance(value, list) and all(
            _matches_type(item, expected_type[0]) for item in value
        )
    return isinstance(value, expected_type) and not isinstance(value, bool)
