"""Decoding of JSON request envelopes ``{"id": ..., "arguments": {...}}``.

Fields bind by name, in any key order; extra keys are ignored.  Numbers may
arrive as JSON numbers or as quoted text, so each numeric field is parsed twice:
once as a double (bare numbers) and once as text (quoted numbers), and the text
is accepted only when it is a plain decimal number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outcomelab.functions.text import DECIMAL_WITH_EXPONENT, PLAIN_DECIMAL, finite_or_null, parse_decimal
from outcomelab.session import spread

_CORRUPT = "_corrupt_record"


def _text_schema(fields: Sequence[str]) -> T.StructType:
    return T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("arguments", T.StructType([T.StructField(f, T.StringType()) for f in fields])),
        T.StructField(_CORRUPT, T.StringType()),
    ])


def _number_schema(fields: Sequence[str]) -> T.StructType:
    return T.StructType([
        T.StructField("arguments", T.StructType([T.StructField(f, T.DoubleType()) for f in fields])),
    ])


def decode_envelope(df: DataFrame, body: str, keep: Sequence[str], text_fields: Sequence[str],
                    numeric_fields: Sequence[str], allow_exponent: bool = False) -> DataFrame:
    """``keep`` columns, ``parse_ok`` and one column per field of a JSON envelope column.

    ``parse_ok`` is true when the body is a JSON object holding an ``arguments``
    object.  When it is false every field is null.  Text fields are taken
    exactly as sent; numeric fields become doubles (JSON numbers, or text that
    is a decimal number) and null otherwise, NaN included.  The body is parsed
    in one projection and the fields are read from the parsed structs in the
    next, so each body is parsed once.
    """
    all_fields = [*text_fields, *numeric_fields]
    # Read as text, a bare JSON number comes back in its decimal or exponent
    # form, so when exponents are accepted the text alone decides.  Without
    # exponents, a bare number such as 1.5E-7 must still count as a number
    # while the quoted text "1.5E-7" must not: only then is the body parsed a
    # second time with the numeric fields typed as doubles.
    two_pass = bool(numeric_fields) and not allow_exponent
    number_struct = (F.from_json(F.col(body), _number_schema(numeric_fields)) if two_pass
                     else F.lit(None).cast(_number_schema(numeric_fields)))
    parsed = spread(df).select(
        *keep,
        F.from_json(F.col(body), _text_schema(all_fields), {"columnNameOfCorruptRecord": _CORRUPT}).alias("_t"),
        number_struct.alias("_n"),
        # text after the object's end makes the body no longer one JSON value
        (F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit("]"))) == 1).alias("_one"))
    t, n = F.col("_t"), F.col("_n")
    ok = F.coalesce(t.isNotNull() & t[_CORRUPT].isNull() & t["arguments"].isNotNull() & F.col("_one"), F.lit(False))
    flagged = parsed.select(*keep, ok.alias("parse_ok"), "_t", "_n")
    pattern = DECIMAL_WITH_EXPONENT if allow_exponent else PLAIN_DECIMAL
    cols = [F.when(F.col("parse_ok"), t["arguments"][f]).alias(f) for f in text_fields]
    for f in numeric_fields:
        quoted = parse_decimal(t["arguments"][f], pattern)
        if two_pass:
            bare = n["arguments"][f]
            value = F.coalesce(finite_or_null(bare), F.when(bare.isNull(), quoted))
        else:
            value = quoted
        cols.append(F.when(F.col("parse_ok"), value).alias(f))
    return flagged.select(*keep, "parse_ok", *cols)
