"""Reference SQL (DuckDB dialect) for ``parse_arrival_lines``."""

from tidemark.sources.arrivals import ARRIVAL_FIELDS, ARRIVAL_HEADER, DECIMAL, INTEGER

# One CSV field; this dialect's engine has no possessive quantifiers and needs none.
FIELD = r'(?:"(?:[^"]|"")*"|[^,"]*)'
_WIDTH = len(ARRIVAL_FIELDS)
_LINE = "^" + ",".join([FIELD] * _WIDTH) + "$"


def _raw(i: int) -> str:
    prefix = ",".join([FIELD] * i)
    pattern = "^" + (prefix + "," if i else "") + "(" + FIELD + ")"
    return f"regexp_extract(t, '{pattern}', 1)"


def _unq(i: int) -> str:
    raw = _raw(i)
    return (f"(CASE WHEN starts_with({raw}, '\"') THEN replace(substr({raw}, 2, length({raw}) - 2), "
            f"'\"\"', '\"') ELSE {raw} END)")


def _typed(i: int, kind: str) -> str:
    u = _unq(i)
    target = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE"}.get(kind, "VARCHAR")
    return f"CASE WHEN {u} = '' THEN NULL ELSE TRY_CAST({u} AS {target}) END"


def _check(i: int, name: str, kind: str) -> str:
    u = _unq(i)
    if kind in ("int", "bigint"):
        target = "BIGINT" if kind == "bigint" else "INTEGER"
        ok = f"({u} = '' OR (regexp_matches({u}, '{INTEGER}') AND TRY_CAST({u} AS {target}) IS NOT NULL))"
    elif kind == "double":
        ok = f"({u} = '' OR regexp_matches({u}, '{DECIMAL}'))"
    else:
        ok = "true"
    if name == "passenger_id":
        ok = f"({u} <> '' AND {ok})"
    return ok


PARSE_ARRIVAL_LINES_SQL = f"""WITH lines AS (
  SELECT file_name, line_no,
         CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS t
  FROM arrival_lines
), kept AS (
  SELECT * FROM lines WHERE t <> '' AND t <> '{ARRIVAL_HEADER}'
), checked AS (
  SELECT *, coalesce(regexp_matches(t, '{_LINE}') AND {" AND ".join(_check(i, n, k) for i, (n, k) in enumerate(ARRIVAL_FIELDS))}, false) AS valid
  FROM kept
)
SELECT file_name, line_no, CASE WHEN valid THEN 'ok' ELSE 'quarantined' END AS status,
       {", ".join(f"CASE WHEN valid THEN {_typed(i, k)} END AS {n}" for i, (n, k) in enumerate(ARRIVAL_FIELDS))}
FROM checked"""
