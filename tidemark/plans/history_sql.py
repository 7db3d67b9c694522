"""Reference SQL (DuckDB dialect) for the record history."""

COLUMNS = ["pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare", "cabin", "embarked", "survived"]


def _known(name: str) -> str:
    """A value with NaN as null."""
    return f"CASE WHEN NOT isnan({name}) THEN {name} END" if name[2:] in ("age", "fare") else name


_CHANGES = ", ".join(f"CASE WHEN {_known('c.' + x)} IS DISTINCT FROM {_known('p.' + x)} THEN '{x}' END" for x in COLUMNS)

MANIFEST_VERSION_HISTORY_SQL = f"""WITH versions AS (
  SELECT * FROM manifest_train QUALIFY row_number() OVER (PARTITION BY passenger_id, recorded_at) = 1
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at) AS version FROM versions
)
SELECT c.passenger_id, c.version::INT AS version, c.recorded_at AS valid_from, n.recorded_at AS valid_to,
       CASE WHEN p.version IS NULL THEN [] ELSE list_filter([{_CHANGES}], lambda x: x IS NOT NULL) END AS changed,
       {", ".join("c." + x for x in COLUMNS)}, c.loaded_at
FROM numbered c LEFT JOIN numbered n ON n.passenger_id = c.passenger_id AND n.version = c.version + 1
LEFT JOIN numbered p ON p.passenger_id = c.passenger_id AND p.version = c.version - 1"""
