"""Raw CSV arrival lines to typed passenger rows, with malformed lines quarantined.

The parser is a set of JVM regular expressions over the line column, so it runs
in whole-stage code generation with no Python per row. A line is valid when the
whole line matches eleven CSV fields (comma separated; a field is either
unquoted text without commas or quotes, or a double-quoted string in which a
doubled quote stands for one quote) and the numeric fields parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

# Header of an arrival file, in field order.
ARRIVAL_HEADER = "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
ARRIVAL_FIELDS = [
    ("passenger_id", "bigint"), ("pclass", "int"), ("name", "string"), ("sex", "string"),
    ("age", "double"), ("sibsp", "int"), ("parch", "int"), ("ticket", "string"),
    ("fare", "double"), ("cabin", "string"), ("embarked", "string"),
]
# Layout of the raw line table, read with this schema rather than inferred.
ARRIVAL_LINES_SCHEMA = StructType([
    StructField("file_name", StringType(), False), StructField("line_no", LongType(), False),
    StructField("line", StringType(), False), StructField("received_at", TimestampType(), False),
])
PARSED_COLUMNS = ["file_name", "line_no", "status"] + [name for name, _ in ARRIVAL_FIELDS]

# One CSV field: a quoted string with doubled inner quotes, or unquoted text.
# Possessive: a long field is matched without a stack frame per character.
FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _line_pattern(width: int) -> str:
    return "(?s)^" + ",".join([FIELD] * width) + "$"


# A comma outside double quotes: an even number of quotes follows it.
COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


def _fields(line: Column) -> Column:
    """Raw field texts of a line already known to have the CSV shape."""
    return F.split(line, COMMA_OUTSIDE_QUOTES, -1)


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse arrival lines into ``file_name, line_no, status`` plus the passenger
    columns. Headers and blank lines are dropped; malformed lines keep their
    position with status 'quarantined' and NULL values."""
    line = F.col(line_col)
    text = F.when(line.endswith("\r"), F.expr(f"substring({line_col}, 1, length({line_col}) - 1)")
                  ).otherwise(line)
    df = lines.withColumn("__text", text).where(
        (F.col("__text") != "") & (F.col("__text") != ARRIVAL_HEADER))
    width = len(ARRIVAL_FIELDS)
    shaped = F.col("__text").rlike(_line_pattern(width))
    values = {}
    checks = []
    df = df.withColumn("__fields", F.when(shaped, _fields(F.col("__text"))))
    for i, (name, kind) in enumerate(ARRIVAL_FIELDS):
        raw = F.col("__fields")[i]
        unq = F.when(raw.startswith('"'),
                     F.regexp_replace(F.regexp_extract(raw, r'(?s)^"(.*)"$', 1), '""', '"')
                     ).otherwise(raw)
        empty = unq == ""
        if kind in ("int", "bigint"):
            typed = F.when(~empty, unq.try_cast(kind))
            ok = empty | (unq.rlike(INTEGER) & typed.isNotNull())
        elif kind == "double":
            typed = F.when(~empty, unq.try_cast("double"))
            ok = empty | unq.rlike(DECIMAL)
        else:
            typed = F.when(~empty, unq)
            ok = F.lit(True)
        if name == "passenger_id":
            ok = ~empty & ok
        values[name] = typed
        checks.append(ok)
    valid = shaped
    for ok in checks:
        valid = valid & ok
    df = df.withColumn("__valid", F.coalesce(valid, F.lit(False)))
    cols = [F.col("file_name"), F.col("line_no"),
            F.when(F.col("__valid"), F.lit("ok")).otherwise(F.lit("quarantined")).alias("status")]
    for name, kind in ARRIVAL_FIELDS:
        cols.append(F.when(F.col("__valid"), values[name]).cast(kind).alias(name))
    return df.select(*cols)
