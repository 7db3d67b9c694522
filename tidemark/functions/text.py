"""Column expressions for text, recodes, flags and bins.

All functions take and return ``Column`` objects and compile to built-in Spark
expressions, so they stay inside whole-stage code generation. Patterns use
Java regular expressions with DOTALL, so a stray line break inside a value
cannot stop a match.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title extraction: text after the first ", " up to the last "." after it.
TITLE_PATTERN = r"(?s), (.*)\."
# A title that swallowed the rest of a married woman's name: "Mrs. Al (Bo".
MRS_OVERCAPTURE_PATTERN = r"(?s)Mrs\. .*"
# Title synonyms: military ranks, and the French forms of Miss and Mrs.
TITLE_SYNONYMS = {"Col": "Mil", "Major": "Mil", "Capt": "Mil", "Mlle": "Miss", "Mme": "Mrs"}
# Name match key: drop " (maiden name)" and then the M-title between ", M" and the last ".".
BRACKET_PATTERN = r"(?s) \(.*\)"
M_TITLE_PATTERN = r"(?s), M.*\."
# Deck groups keyed by the first cabin letter; T is an unusable deck.
DECK_GROUPS = {"A": "AB", "B": "AB", "C": "CD", "D": "CD", "E": "EFG", "F": "EFG", "G": "EFG"}
DECK_SENTINELS = ("T",)
# Age bands, right-closed: (0, 14.9] child, (14.9, 54.9] adult, (54.9, 99] senior.
AGE_EDGES = (0.0, 14.9, 54.9, 99.0)
AGE_LABELS = ("C", "A", "S")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL so that averages and comparisons treat it as missing."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def extract(c: str | Column, pattern: str, group: int = 1) -> Column:
    """First capture group of the first match; no match gives NULL (not '')."""
    c = col_of(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def replace_pattern(c: str | Column, pattern: str, replacement: str) -> Column:
    """Replace every match; NULL passes through."""
    return F.regexp_replace(col_of(c), pattern, replacement)


def recode(c: str | Column, mapping: Mapping, keep_unmapped: bool = True) -> Column:
    """Whole-value recode. Unmapped values pass through, or become NULL."""
    c = col_of(c)
    expr = None
    for source, target in mapping.items():
        cond = c.isNull() if source is None else (c == F.lit(source))
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    if expr is None:
        return c if keep_unmapped else F.lit(None)
    return expr.otherwise(c) if keep_unmapped else expr


def null_if(c: str | Column, values: Iterable) -> Column:
    """Listed sentinel values become NULL."""
    c = col_of(c)
    return F.when(~c.isin(list(values)), c)


def is_present(c: str | Column) -> Column:
    """True when the value is not NULL (empty text still counts as present)."""
    return col_of(c).isNotNull()


def at_least(c: str | Column, threshold) -> Column:
    """``c >= threshold``; a missing value gives False."""
    return F.coalesce(col_of(c) >= F.lit(threshold), F.lit(False))


def sex_is_male(c: str | Column, male: str = "male", female: str = "female") -> Column:
    """Exact, case-sensitive recode to a boolean; anything else is NULL."""
    c = col_of(c)
    return F.when(c == male, F.lit(True)).when(c == female, F.lit(False))


def cut(c: str | Column, edges: Sequence[float] = AGE_EDGES,
        labels: Sequence[str] = AGE_LABELS) -> Column:
    """Right-closed labelled bins; values outside every bin (or NaN) give NULL."""
    if len(edges) != len(labels) + 1:
        raise ValueError("cut needs one more edge than labels")
    c = nan_to_null(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(float(lo))) & (c <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def deck_letter(c: str | Column, sentinels: Iterable[str] = DECK_SENTINELS) -> Column:
    """First character of the cabin when it is an upper-case A-Z letter, sentinels removed."""
    first = F.substring(col_of(c), 1, 1)
    letter = F.when(first.rlike("^[A-Z]$"), first)
    return null_if(letter, sentinels)


def deck_group(letter: str | Column, groups: Mapping[str, str] = DECK_GROUPS) -> Column:
    """Group deck letters; other letters pass through, NULL stays NULL."""
    return recode(letter, groups, keep_unmapped=True)


def raw_title(name: str | Column) -> Column:
    """Greedy text between the first ', ' and the last '.' after it, spaces kept."""
    return extract(name, TITLE_PATTERN, 1)


def repair_title(raw: str | Column) -> Column:
    """Cut a title that swallowed the rest of a married woman's name."""
    return replace_pattern(raw, MRS_OVERCAPTURE_PATTERN, "Mrs")


def normalize_title(raw: str | Column, synonyms: Mapping[str, str] = TITLE_SYNONYMS) -> Column:
    """Repair Mrs over-capture, then map exact synonyms."""
    return recode(repair_title(raw), synonyms, keep_unmapped=True)


def title_of(name: str | Column) -> Column:
    return normalize_title(raw_title(name))


def match_key(name: str | Column) -> Column:
    """Name key that gives spouses the same value: drop the bracket, then the M-title."""
    without_bracket = replace_pattern(name, BRACKET_PATTERN, "")
    return replace_pattern(without_bracket, M_TITLE_PATTERN, ", ")
