"""Shared pieces of the reference SQL (DuckDB dialect).

The reference statements restate each query's rule independently of the
Spark code, over the stored tables registered as views under their names.
These pieces are the rules several statements share: the message decode, the
strict time-text parse, CSV cell splitting and the number rule.
"""

from __future__ import annotations


def json_number(field: str) -> str:
    """A numeric reading field: JSON numbers, and quoted NaN/Infinity spellings."""
    path = f"'$.\"{field}\"'"
    j = f"json_extract(t, {path})"
    s = f"json_extract_string(t, {path})"
    return (
        f"CASE WHEN is_object THEN CASE "
        f"WHEN json_type({j}) IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN try_cast({j} AS DOUBLE) "
        f"WHEN json_type({j}) = 'VARCHAR' THEN CASE "
        f"WHEN {s} = 'NaN' THEN 'NaN'::DOUBLE "
        f"WHEN {s} IN ('Infinity', '+Infinity', 'INF', '+INF') THEN 'Infinity'::DOUBLE "
        f"WHEN {s} IN ('-Infinity', '-INF') THEN '-Infinity'::DOUBLE END END END"
    )


def decoded_messages(unescape: bool = True) -> str:
    """Every topic message with the five decoded fields (plus ``t``, the parsed text)."""
    text = "replace(decode(value), '\\/', '/')" if unescape else "decode(value)"
    return f"""
SELECT topic, "partition", "offset", "timestamp", value, t, is_object,
       CASE WHEN is_object THEN json_extract_string(t, '$."timestamp_utc"') END AS timestamp_utc,
       {json_number('timestamp_epoch')} AS timestamp_epoch,
       {json_number('temp_f')} AS temp_f,
       {json_number('temp_c')} AS temp_c,
       {json_number('device_id')} AS device_id
FROM (
  SELECT *, coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false) AS is_object
  FROM (SELECT *, {text} AS t FROM topic_messages)
)"""


def finite(col: str) -> str:
    """The column is non-null, not NaN and not infinite."""
    return f"({col} IS NOT NULL AND NOT isnan({col}) AND NOT isinf({col}))"


VALID = " AND ".join(finite(c) for c in ("timestamp_epoch", "temp_f", "temp_c", "device_id"))

COMPLETE = (
    "timestamp_utc IS NOT NULL AND timestamp_epoch IS NOT NULL AND temp_f IS NOT NULL "
    "AND temp_c IS NOT NULL AND device_id IS NOT NULL AND NOT isnan(timestamp_epoch) "
    "AND NOT isnan(temp_f) AND NOT isnan(temp_c) AND NOT isnan(device_id)"
)

_SHAPE = "'^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$'"


def parse_time(col: str, day_first: bool = True) -> str:
    """Strict day-first (or month-first) time-text parse; null when the text does not fit."""
    fmt = "'%d/%m/%Y %H:%M'" if day_first else "'%m/%d/%Y %H:%M'"
    return f"(CASE WHEN regexp_matches(trim({col}), {_SHAPE}) THEN try_strptime(trim({col}), {fmt}) END)"


def epoch_time(col: str) -> str:
    """Epoch seconds as a timestamp (null when not finite or out of range)."""
    return f"(CASE WHEN abs({col}) < 9.2e12 THEN make_timestamp(CAST(floor({col} * 1000000) AS BIGINT)) END)"


def epoch_floor(col: str, unit: int) -> str:
    """Epoch seconds cut down to a whole unit, as a timestamp."""
    return f"(CASE WHEN abs({col}) < 9.2e12 THEN make_timestamp(CAST(floor({col} / {unit}) * {unit} AS BIGINT) * 1000000) END)"


def utc(col: str) -> str:
    """A stored instant as a UTC wall-clock timestamp."""
    return f"timezone('UTC', {col})"


def event_day(col: str = "timestamp_epoch") -> str:
    """The UTC date of epoch seconds."""
    return f"CAST({epoch_time(col)} AS DATE)"


DOC_KEY_FORMAT = "'%Y-%m-%dT%H:%M:%S.%gZ'"


def doc_key(col: str) -> str:
    """The index document id of a timestamp."""
    return f"strftime({col}, {DOC_KEY_FORMAT})"


def cells(line: str) -> str:
    """CSV cells: commas inside double quotes do not split; quotes are removed."""
    guarded = (
        f"array_to_string(list_transform(string_split({line}, '\"'), "
        f"lambda x, i: CASE WHEN i % 2 = 0 THEN replace(x, ',', chr(1)) ELSE x END), '')"
    )
    return f"list_transform(string_split({guarded}, ','), lambda c: replace(c, chr(1), ','))"


NUMBER_PATTERN = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$'"


def number(cell: str) -> str:
    """A decimal or E-notation cell as a double, else null."""
    return f"(CASE WHEN regexp_matches(trim({cell}), {NUMBER_PATTERN}) THEN CAST(trim({cell}) AS DOUBLE) END)"


def strip_cr(col: str) -> str:
    """The text without one trailing carriage return."""
    return f"regexp_replace({col}, '\\r$', '')"


def reading_rows() -> str:
    """Data lines of csv_lines bound to the five reading columns by position."""
    c = "c"
    return f"""
SELECT file_name, line_no, text,
       CASE WHEN {c}[1] <> '' THEN {c}[1] END AS timestamp_utc,
       {number(f'{c}[2]')} AS timestamp_epoch,
       {number(f'{c}[3]')} AS temp_f,
       {number(f'{c}[4]')} AS temp_c,
       {number(f'{c}[5]')} AS device_id
FROM (
  SELECT file_name, line_no, text, {cells('text')} AS {c}
  FROM (SELECT file_name, line_no, {strip_cr('line')} AS text FROM csv_lines WHERE line_no <> 1)
  WHERE text <> ''
)"""


def stored_nan(col: str) -> str:
    """NaN test for a double read from parquet.

    DuckDB's statistics pruning can turn ``isnan`` on a scanned column into a
    constant false, so the value's text is tested instead.
    """
    return f"(lower(CAST({col} AS VARCHAR)) IN ('nan', '-nan'))"


NEWEST_MODEL = "(SELECT * FROM model_versions ORDER BY model_version DESC LIMIT 1)"


def model_prediction(m: str = "m") -> str:
    """intercept + sum_j weights[j] * (x_j - centers[j]), summed left to right."""
    def x(j: int) -> str:
        return (
            f"CASE {m}.features[{j}] WHEN 'timestamp_epoch' THEN timestamp_epoch WHEN 'temp_f' THEN temp_f "
            f"WHEN 'temp_c' THEN temp_c WHEN 'device_id' THEN device_id END"
        )

    expr = f"{m}.intercept"
    for j in range(1, 5):
        term = f"{m}.weights[{j}] * (({x(j)}) - {m}.centers[{j}])"
        expr = f"({expr} + CASE WHEN len({m}.features) >= {j} THEN {term} ELSE 0.0 END)"
    return expr


def ridge_fit(rows: str, held_out: str, reg_values: str = "(VALUES (0.1::DOUBLE)) AS g(lam)") -> str:
    """Ridge fit of temp_c on (timestamp_epoch, temp_f, device_id) by Cramer's rule.

    ``rows`` is a statement with the three features, ``temp_c`` and whatever
    ``held_out`` needs. With R the training correlation matrix, r the
    feature-label correlations and k = 1 + lam / sigma_y, the standardized
    weights solve (R - I + k I) beta = r; raw weights are beta * sigma_y / sigma_j.
    Returns lam, w1..w3, b, train_rows, test_rows and rmse over held-out rows.
    """
    return f"""
WITH d AS (SELECT *, ({held_out}) AS h FROM ({rows})),
mo AS (
  SELECT lam,
         count(*) FILTER (WHERE NOT h) AS n, count(*) FILTER (WHERE h) AS nt,
         avg(timestamp_epoch) FILTER (WHERE NOT h) AS m1, avg(temp_f) FILTER (WHERE NOT h) AS m2,
         avg(device_id) FILTER (WHERE NOT h) AS m3, avg(temp_c) FILTER (WHERE NOT h) AS my,
         stddev_pop(timestamp_epoch) FILTER (WHERE NOT h) AS s1, stddev_pop(temp_f) FILTER (WHERE NOT h) AS s2,
         stddev_pop(device_id) FILTER (WHERE NOT h) AS s3, stddev_pop(temp_c) FILTER (WHERE NOT h) AS sy,
         corr(timestamp_epoch, temp_f) FILTER (WHERE NOT h) AS p, corr(timestamp_epoch, device_id) FILTER (WHERE NOT h) AS q,
         corr(temp_f, device_id) FILTER (WHERE NOT h) AS r,
         corr(timestamp_epoch, temp_c) FILTER (WHERE NOT h) AS c1, corr(temp_f, temp_c) FILTER (WHERE NOT h) AS c2,
         corr(device_id, temp_c) FILTER (WHERE NOT h) AS c3
  FROM d, {reg_values} GROUP BY lam
),
k AS (SELECT *, 1 + lam / sy AS kk FROM mo),
dt AS (SELECT *, kk * (kk * kk - r * r) - p * (p * kk - r * q) + q * (p * r - kk * q) AS det FROM k),
w AS (
  SELECT *,
    (c1 * (kk * kk - r * r) - p * (c2 * kk - r * c3) + q * (c2 * r - kk * c3)) / det * sy / s1 AS w1,
    (kk * (c2 * kk - r * c3) - c1 * (p * kk - r * q) + q * (p * c3 - c2 * q)) / det * sy / s2 AS w2,
    (kk * (kk * c3 - c2 * r) - p * (p * c3 - c2 * q) + c1 * (p * r - kk * q)) / det * sy / s3 AS w3
  FROM dt
),
fit AS (SELECT *, my - w1 * m1 - w2 * m2 - w3 * m3 AS b FROM w)
SELECT fit.lam, fit.w1, fit.w2, fit.w3, fit.b, fit.n AS train_rows, fit.nt AS test_rows,
       (SELECT sqrt(avg(pow(d.temp_c - (fit.b + fit.w1 * d.timestamp_epoch + fit.w2 * d.temp_f + fit.w3 * d.device_id), 2)))
        FROM d WHERE d.h) AS rmse
FROM fit"""
