"""The data dictionary: category levels, numeric ranges and recode values.

The dictionary is a small, fixed table (one row per field and level).  It is
read once and compiled into literal lookup maps so that canonical spelling and validation run inside whole-stage code
generation with no join and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outcomelab.functions.text import match_key, match_key_py
from outcomelab.spec import SurveySpec


@dataclass(frozen=True)
class Dictionary:
    kinds: dict[str, str]
    levels: dict[str, list[str]]            # field -> levels in dictionary order
    ranges: dict[str, tuple[float, float]]  # numeric field -> (min_allowed, max_allowed)
    ordinal: dict[str, dict[str, float]]    # field -> level -> ordinal code
    age_midpoint: dict[str, int]            # age band -> representative age
    short_labels: dict[str, dict[str, str]]  # field -> level -> display name

    @staticmethod
    def from_table(domains: DataFrame, age_field: str | None = None) -> "Dictionary":
        rows = domains.select(
            "field", "kind", "level", "level_rank", "min_allowed", "max_allowed",
            "ordinal_code", "age_midpoint", "short_label").collect()
        kinds: dict[str, str] = {}
        by_field: dict[str, list] = {}
        ranges: dict[str, tuple[float, float]] = {}
        ordinal: dict[str, dict[str, float]] = {}
        ages: dict[str, int] = {}
        shorts: dict[str, dict[str, str]] = {}
        for r in rows:
            kinds[r.field] = r.kind
            if r.kind == "numeric":
                ranges[r.field] = (r.min_allowed, r.max_allowed)
                continue
            if r.level is None:
                continue
            by_field.setdefault(r.field, []).append((r.level_rank, r.level))
            if r.ordinal_code is not None:
                ordinal.setdefault(r.field, {})[r.level] = float(r.ordinal_code)
            if r.age_midpoint is not None and r.field == age_field:
                ages[r.level] = int(r.age_midpoint)
            if r.short_label is not None:
                shorts.setdefault(r.field, {})[r.level] = r.short_label
        # dictionary order; a level without a rank goes after the ranked ones
        levels = {f: [lv for _, _, lv in sorted({(r is None, r or 0, lv) for r, lv in v})]
                  for f, v in by_field.items()}
        return Dictionary(kinds, levels, ranges, ordinal, ages, shorts)

    # ----- compiled expressions -------------------------------------------------

    def canonical(self, field: str, col: Column | None = None) -> Column:
        """The dictionary spelling of an answer, or null when it matches no level.

        Outer ASCII white space and the case of ASCII letters are ignored; any
        other difference (inner spaces, Unicode look-alikes) leaves the answer unknown.
        """
        col = F.col(field) if col is None else col
        pairs = []
        for level in self.levels.get(field, []):
            pairs += [F.lit(match_key_py(level)), F.lit(level)]
        if not pairs:
            return F.lit(None).cast("string")
        return F.try_element_at(F.create_map(*pairs), match_key(col))

    def checks(self, fields, numeric, cols: dict[str, Column] | None = None,
               canon: dict[str, Column] | None = None) -> list[Column]:
        """One column per field: its error code, or null when the value is valid.

        ``canon`` may hold already computed canonical spellings, so that the
        lookup is evaluated once per field and row.
        """
        cols = cols or {}
        canon = canon or {}
        out = []
        for f in fields:
            c = cols.get(f, F.col(f))
            if f in numeric:
                lo, hi = self.ranges[f]
                out.append(
                    F.when(c.isNull() | F.isnan(c), F.lit(f"{f}:missing"))
                    .when((c < F.lit(lo)) | (c > F.lit(hi)), F.lit(f"{f}:out_of_range")))
            else:
                out.append(
                    F.when(c.isNull(), F.lit(f"{f}:missing"))
                    .when(canon.get(f, self.canonical(f, c)).isNull(), F.lit(f"{f}:unknown_level")))
        return out

    def errors(self, fields, numeric, cols: dict[str, Column] | None = None,
               canon: dict[str, Column] | None = None) -> Column:
        """Sorted array of ``field:missing`` / ``field:unknown_level`` / ``field:out_of_range``."""
        return compact_sorted(self.checks(fields, numeric, cols, canon))

    def is_valid(self, fields, numeric, cols: dict[str, Column] | None = None,
                 canon: dict[str, Column] | None = None) -> Column:
        """True when every field passes (no error array is built)."""
        return F.coalesce(*self.checks(fields, numeric, cols, canon)).isNull()

    def lookup(self, mapping: dict[str, object], col: Column) -> Column:
        """Literal map lookup on an already canonical value."""
        if not mapping:
            return F.lit(None)
        pairs = []
        for k, v in mapping.items():
            pairs += [F.lit(k), F.lit(v)]
        return F.try_element_at(F.create_map(*pairs), col)

    def age_of(self, col: Column) -> Column:
        return self.lookup(self.age_midpoint, col).cast("int")

    def ordinal_of(self, field: str, col: Column) -> Column:
        return self.lookup(self.ordinal.get(field, {}), col).cast("double")


CANON_PREFIX = "_canon_"


def compact_sorted(items: list[Column]) -> Column:
    """Sorted array of the non-null items.

    Built from ``array_except`` and ``sort_array`` rather than lambda-based
    array functions, whose plan canonicalisation grows exponentially with the
    size of their arguments.
    """
    return F.sort_array(F.array_except(F.array(*items), F.array(F.lit(None).cast("string"))))


def with_canonical(df: DataFrame, d: Dictionary, fields) -> tuple[DataFrame, dict[str, Column]]:
    """Add the dictionary spelling of each text field as a column, computed once."""
    out = df.withColumns({CANON_PREFIX + f: d.canonical(f) for f in fields})
    return out, {f: F.col(CANON_PREFIX + f) for f in fields}


def validate(df: DataFrame, d: Dictionary, spec: SurveySpec, keep: list[str] | None = None) -> DataFrame:
    """One row per input row with ``accepted`` and the sorted list of ``errors``."""
    keep = keep if keep is not None else [spec.key, spec.write_time]
    staged, canon = with_canonical(df, d, spec.text_columns)
    errs = d.errors(spec.value_columns, spec.numeric, canon=canon)
    return staged.select(*keep, errs.alias("errors")).select(*keep, (F.size("errors") == 0).alias("accepted"), "errors")


def canonicalize(df: DataFrame, d: Dictionary, spec: SurveySpec, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Replace text answers with their dictionary spelling (null when unknown)."""
    fields = spec.text_columns if fields is None else fields
    return df.withColumns({f: d.canonical(f) for f in fields})


def accepted_canonical(df: DataFrame, d: Dictionary, spec: SurveySpec, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Keep the rows whose answers all pass the dictionary, in dictionary spelling."""
    fields = spec.value_columns if fields is None else fields
    text = tuple(f for f in fields if f not in spec.numeric)
    staged, canon = with_canonical(df, d, text)
    kept = staged.where(d.is_valid(fields, spec.numeric, canon=canon))
    return kept.select(*[canon[c].alias(c) if c in canon else F.col(c) for c in df.columns])
