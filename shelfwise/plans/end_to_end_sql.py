"""DuckDB SQL equivalents of the queries in :mod:`shelfwise.plans.end_to_end`, except those that parse raw text."""

from shelfwise.sources.review_csv import HEADER

_CSV_FIELD_PATTERN = r'("([^"]|"")*"|([^",\n][^,\n]*)?)'

# A multiline record stays intact only if it has ten well-formed fields. Otherwise, each line becomes its own record.
ARCHIVE_DELIVERY = f"""
SELECT dataset, file_name, row_number() OVER (PARTITION BY dataset, file_name ORDER BY record_no, part) AS place,
       raw_text
FROM (
    SELECT 'reviews' AS dataset, record_no, file_name, unnest(parts) AS raw_text, generate_subscripts(parts, 1) AS part
    FROM (
        SELECT record_no, file_name,
               CASE WHEN regexp_full_match(raw_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{9}}') THEN [raw_text]
                    ELSE string_split(raw_text, chr(10)) END AS parts
        FROM review_records WHERE raw_text <> '{HEADER}'
    )
    UNION ALL
    SELECT 'products', *, 1 FROM product_lines
)
"""
