r"""Search for credentials in texts: known forms, and strings with high entropy.

Known forms are found by pattern: ``assign`` (a keyword such as ``password`` that
is given a value of 12 characters or more), ``access`` (access key ids) and ``hex``
(16 or more hexadecimal digits).  Beyond these, candidate strings are tested by
Shannon entropy in a sliding window of 20 characters.  The window's sum of
``n * log2(n)`` over its character counts is carried along, and each step changes
only the two counts of the characters that enter and leave.  Strings of one
character class (hexadecimal or general) meet that class's threshold.  An allow
list drops what is known to be harmless, such as UUIDs and documented examples.
A candidate that known forms cover as a whole is not reported again; one that they cover
in part is, since the secret may be in the rest.

A span is ``kind:start:end`` in code points, end exclusive.

Work grows in proportion to the text, also where one string is very long or a text holds
very many matches: matches and candidates are swept in order, in blocks, so that no step
copies or compares all that was found before it.

Defined cases: a null or empty text has no spans; repeated rows are searched one
by one; an empty table gives an empty result.  The input row travels in the struct
``document``, so its columns never clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.session import read_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Long strings that mix letters and digits.
CANDIDATE = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])"
             r"[A-Za-z0-9+/_=-]{20,}")
#: Harmless strings: UUIDs, documented example keys, and words joined by dashes or slashes.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
           r"|EXAMPLE|^[A-Za-z]*([/_-][A-Za-z]+)*([/_-][0-9]+)*$")

WINDOW = 20
#: Bits per character that a window must reach: for strings of hexadecimal digits, and for all others.
HEX_BITS, GENERAL_BITS = 3.0, 3.7
KINDS = ("assign", "access", "hex", "entropy")
_SPAN = "struct<start:int,kind:int,end:int,value:string>"
_BLOCK = 128


def _sweep(items: str, first: str, step: str, emit: str) -> str:
    """SQL for the spans that come up while a state passes over an array.

    ``step`` is the next state and ``emit`` an array of spans, both from the state ``s.now`` and the item ``e``.
    """
    return f"""
        transform(array({items}), all -> aggregate(
            transform(sequence(0, greatest(size(all) - 1, 0) DIV {_BLOCK}), b -> slice(all, b * {_BLOCK} + 1, {_BLOCK})),
            struct({first} AS now, CAST(array() AS array<array<{_SPAN}>>) AS out),
            (o, block) -> transform(
                array(aggregate(block, struct(o.now AS now, CAST(array() AS array<{_SPAN}>) AS out),
                                (s, e) -> struct({step} AS now, concat(s.out, {emit}) AS out))),
                i -> struct(i.now AS now, concat(o.out, array(i.out)) AS out))[0],
            o -> flatten(o.out)))[0]"""


def _span(start: str, kind: str | int, end: str, value: str = "CAST(NULL AS string)") -> str:
    return f"CAST(struct({start} AS start, {kind} AS kind, {end} AS end, {value} AS value) AS {_SPAN})"


#: Comes after all spans of a text.
_LAST = f"array({_span(str(2 ** 31 - 1), 3, str(2 ** 31 - 1))})"
_NONE = f"CAST(array() AS array<{_SPAN}>)"


def _spans(text: str, pattern: str, kind: int) -> Column:
    """Leftmost non-overlapping matches; places follow from the lengths of the matches and of the text between them."""
    regex = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    matches = f"""zip_with(slice(split({text}, {regex}, -1), 1, size(found)), found,
                             (g, v) -> struct(length(g) AS gap, length(v) AS size, v AS value))"""
    placed = _sweep(matches, "0", "s.now + e.gap + e.size",
                    f"array({_span('s.now + e.gap', kind, 's.now + e.gap + e.size', 'e.value')})")
    return F.expr(f"""transform(array(regexp_extract_all({text}, {regex}, 0)),
                                found -> CASE WHEN size(found) = 0 THEN {_NONE} ELSE {placed} END)[0]""")


def _uncovered() -> str:
    """SQL for the ``candidates`` that the spans of ``base`` don't cover as a whole.

    The state holds how far spans have reached (``far``), the last candidate, and how far it is covered without a gap.
    """
    reached = "CASE WHEN e.start <= s.now.reach THEN greatest(s.now.reach, e.end) ELSE s.now.reach END"
    return _sweep(
        f"array_sort(concat(base, candidates, {_LAST}))", f"struct(0 AS far, CAST(NULL AS {_SPAN}) AS last, 0 AS reach)",
        f"""CASE WHEN e.kind < 3 THEN struct(greatest(s.now.far, e.end) AS far, s.now.last AS last, {reached} AS reach)
                 ELSE struct(s.now.far AS far, e AS last, greatest(s.now.far, e.start) AS reach) END""",
        f"CASE WHEN e.kind = 3 AND s.now.reach < s.now.last.end THEN array(s.now.last) ELSE {_NONE} END")


def _count(char: str, window: str) -> str:
    return f"(length({window}) - length(replace({window}, {char}, '')))"


def _weight(count: str) -> str:
    return f"CASE WHEN {count} > 1 THEN {count} * log2({count}) ELSE 0D END"


def _entropy(value: str) -> str:
    """SQL for the highest entropy, in bits per character, of any full window in the string.

    The state holds the window and ``total``, the sum of n * log2(n) over the counts of its characters.
    """
    leaves, stays = _count("substring(s.window, 1, 1)", "s.window"), _count("c", "s.window")
    total = f"(s.total - {_weight(stays)} + {_weight(f'({stays} + 1)')})"
    return f"""
        aggregate(
            split({value}, ''),
            struct(0D AS total, '' AS window, 0D AS best),
            (s, c) -> transform(
                transform(array(s), s -> CASE WHEN length(s.window) < {WINDOW} THEN s ELSE struct(
                    s.total - {_weight(leaves)} + {_weight(f'({leaves} - 1)')} AS total,
                    substring(s.window, 2) AS window, s.best AS best) END),
                s -> struct(
                    {total} AS total, concat(s.window, c) AS window,
                    CASE WHEN length(s.window) = {WINDOW - 1}
                         THEN greatest(s.best, log2({WINDOW}D) - {total} / {WINDOW}) ELSE s.best END AS best))[0],
            s -> s.best)"""


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``document`` (the input row), ``body`` (its text, never null) and ``found``: the spans in order."""
    body = docs.select(F.struct("*").alias("document"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    known = body.select(
        "document", "body",
        F.filter(_spans("body", ASSIGN, 0),
                 lambda s: F.length(F.regexp_extract(s["value"], f"^(?:{ASSIGN})", 2)) >= 12).alias("assigned"),
        _spans("body", ACCESS, 1).alias("access"), _spans("body", HEX, 2).alias("hex"),
        _spans("body", CANDIDATE, 3).alias("candidates"))
    based = known.select("document", "body", F.array_sort(F.concat("assigned", "access", "hex")).alias("base"), "candidates")
    high = F.expr(f"""
        filter(CASE WHEN size(candidates) = 0 THEN candidates ELSE {_uncovered()} END, m ->
            NOT m.value RLIKE '{ALLOWED}'
            AND {_entropy('m.value')} >= CASE WHEN m.value RLIKE '^[0-9A-Fa-f]+$' THEN {HEX_BITS} ELSE {GENERAL_BITS} END)
        """)
    return based.select("document", "body", F.array_sort(F.concat("base", high)).alias("found"))


def span_text(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with each span, or run of overlapping spans, replaced by the mark; other columns as they were."""
    # Overlapping spans are one; each block of them is cut from its own part of the text.
    apart = _sweep(
        f"concat(found, {_LAST})", f"CAST(NULL AS {_SPAN})",
        f"CASE WHEN e.start < s.now.end THEN {_span('s.now.start', 0, 'greatest(s.now.end, e.end)')} ELSE e END",
        f"CASE WHEN e.start >= s.now.end THEN array(s.now) ELSE {_NONE} END")
    found = find_secrets(docs).withColumn("gone", F.expr(f"CASE WHEN size(found) = 0 THEN {_NONE} ELSE {apart} END"))
    cut = F.expr(f"""
        concat(array_join(transform(
            transform(sequence(0, (size(gone) - 1) DIV {_BLOCK}), b -> struct(
                coalesce(get(gone, b * {_BLOCK} - 1).end, 0) AS begin, slice(gone, b * {_BLOCK} + 1, {_BLOCK}) AS spans)),
            p -> transform(
                array(substring(body, p.begin + 1, element_at(p.spans, -1).end - p.begin)),
                part -> array_join(transform(p.spans, (m, i) -> concat(substring(
                    part, coalesce(get(p.spans, i - 1).end, p.begin) - p.begin + 1,
                    m.start - coalesce(get(p.spans, i - 1).end, p.begin)), '{mark}')), ''))[0]), ''),
            substring(body, element_at(gone, -1).end + 1))""")
    text = F.when(F.size("found") == 0, F.col("document.text")).otherwise(cut)
    return found.select("document", text.alias("clean")).select(
        *[F.col("clean").alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of known forms and all spans for every document."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"] < 3)
    return found.select(
        "document.doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("found")).alias("spans"))
