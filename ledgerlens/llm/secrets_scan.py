"""Secret scan: credential patterns, plus strings whose characters look random.

The patterns find assignments of passwords and tokens, access keys and long hexadecimal strings.  For
the rest, a window slides over each long unbroken string and keeps a count per character; the Shannon
entropy of the window follows from the counts that change.  A string is reported when its highest
window passes the bound of its character class and no allow-listed form explains it.  What the patterns
found, and parts of a string that are known to be harmless, are cut out before.  All of it is
built-in expressions on one row at a time, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Kinds of findings, in the order in which they are listed at equal starts.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"

#: Unbroken strings that are measured, and the window's length.
CANDIDATE = r"[A-Za-z0-9+/=_-]{20,}"
WINDOW = 20

#: Bits per character above which a window looks random: hexadecimal digits only, or a wider alphabet.
HEX_BITS = 3.1
WIDE_BITS = 3.7

#: Parts of strings, up to the next "=" or "/", that are not secrets however random they look:
#: documentation placeholders, and identifiers in the 8-4-4-4-12 form.
HARMLESS = r"(?i)example|sample|placeholder|changeme|dummy|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}[=/]?$"

#: The same for whole strings: digits only, and letters that can be words, without a small letter between
#: capitals or six consonants in a row ("h" and "y" are not counted as such).
ALLOWED = (
    r"^[0-9+/=_-]*$",
    r"^(?!.*(?:[A-Z][a-z][A-Z]|(?i:[b-df-gj-np-tv-xz]{6})))[^0-9]*$",
)

_NONE = "CAST(array() AS array<struct<start:int,rank:int,end:int>>)"


#: Arrays grow in runs of so many entries, as each entry added to an array copies it.
RUN = 128


def _literal(pattern: str) -> str:
    return "r'" + pattern.replace("'", "\\x27") + "'"


def _bound(name: str, value: str, body: str) -> str:
    """SQL that computes ``value`` once and calls it ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _places(found: str, pattern: str, rank: int, wanted: str = "true", text: str = "_text") -> str:
    """SQL for the places of the matches ``found`` of a pattern, in text order.

    They follow from the lengths of the matches and of the gaps between them.
    """
    sized = f"zip_with({found}, slice(split({text}, {_literal(pattern)}), 1, size({found})), (m, gap) -> struct(length(gap) AS gap, length(m.hit) AS long, {wanted} AS wanted))"
    start = "done.at + m.gap"
    run = (
        f"aggregate(slice(sized, k + 1, {RUN}), struct(element_at(runs, -1).at AS at, {_NONE} AS spans), (done, m) -> struct({start} + m.long AS at, "
        f"CASE WHEN m.wanted THEN array_append(done.spans, struct({start} AS start, {rank} AS rank, {start} + m.long AS end)) ELSE done.spans END AS spans))"
    )
    runs = f"aggregate(sequence(0, size(sized) - 1, {RUN}), array(struct(0 AS at, {_NONE} AS spans)), (runs, k) -> array_append(runs, {run}))"
    return f"CASE WHEN size({found}) = 0 THEN {_NONE} ELSE {_bound('sized', sized, f'flatten(transform({runs}, run -> run.spans))')} END"


def _masked(text: str, spans: str, mask: str) -> str:
    """SQL for the text with ``mask`` in place of each span ``s``; what is behind ``done.at`` was masked before.

    Spans are sorted by start.  A run of them is cut from the part of the text that it covers.
    """
    at = "element_at(runs, -1).at"
    own = f"slice(given.spans, k + 1, {RUN})"
    region = f"substr(given.text, {at} + 1, greatest(array_max(transform({own}, s -> s.end)) - {at}, 0))"
    before = "substr(done.region, done.at - done.base + 1, greatest(s.start - done.at, 0))"
    run = (
        f"aggregate({own}, struct({at} AS at, {at} AS base, {region} AS region, CAST(array() AS array<string>) AS parts), (done, s) -> struct("
        f"greatest(done.at, s.end) AS at, done.base AS base, done.region AS region, array_append(done.parts, concat({before}, {mask})) AS parts), "
        f"done -> struct(done.at AS at, array_join(done.parts, '') AS part))"
    )
    runs = f"aggregate(sequence(0, size(given.spans) - 1, {RUN}), array(struct(0 AS at, '' AS part)), (runs, k) -> array_append(runs, {run}))"
    whole = _bound("runs", runs, f"concat(array_join(transform(runs, run -> run.part), ''), substr(given.text, {at} + 1))")
    return f"CASE WHEN size({spans}) = 0 THEN {text} ELSE {_bound('given', f'struct({text} AS text, {spans} AS spans)', whole)} END"


def highest_entropy(string: str, window: int = WINDOW) -> str:
    """SQL for the highest Shannon entropy (bits per character) of any window of an ASCII string.

    With counts c that sum to w, the entropy is log2(w) - sum(c * log2(c)) / w.  A step changes the
    counts of the character that leaves and the one that enters, and so two terms of that sum.
    """
    term = lambda n: f"(CASE WHEN {n} > 1 THEN ({n}) * log2({n}) ELSE 0D END)"
    new, old = f"ascii(substr({string}, i, 1))", f"(CASE WHEN i > {window} THEN ascii(substr({string}, i - {window}, 1)) ELSE -1 END)"
    left = f"coalesce(get(done.counts, {old}), 0)"
    kept = f"(get(done.counts, {new}) - CAST({old} = {new} AS INT))"
    total = f"(done.total + {term(f'{left} - 1')} - {term(left)} + {term(f'{kept} + 1')} - {term(kept)})"
    return (
        f"aggregate(sequence(1, length({string})), struct(array_repeat(0, 128) AS counts, 0D AS total, 0D AS highest), (done, i) -> struct("
        f"transform(done.counts, (n, k) -> n + CAST(k = {new} AS INT) - CAST(k = {old} AS INT)) AS counts, "
        f"{total} AS total, "
        f"CASE WHEN i >= {window} THEN greatest(done.highest, log2({window}) - {total} / {window}) ELSE done.highest END AS highest), "
        f"done -> done.highest)"
    )


#: SQL for the text with spaces in place of what the patterns found.
_UNCOVERED = _masked("_text", "sort_array(_base)", "repeat(' ', greatest(s.end - greatest(s.start, done.at), 0))")

#: SQL for that text with spaces in place of the harmless parts of its long strings, too.
_SUSPECT = (
    "CASE WHEN size(_long) = 0 THEN _open ELSE "
    + _bound(
        "gaps",
        f"split(_open, '{CANDIDATE}')",
        f"concat(array_join(zip_with(slice(gaps, 1, size(_long)), _long, (gap, m) -> concat(gap, array_join(transform(split(m, '(?<=[=/])'), "
        f"p -> CASE WHEN p RLIKE {_literal(HARMLESS)} THEN repeat(' ', length(p)) ELSE p END), ''))), ''), element_at(gaps, -1))",
    )
    + " END"
)


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: an array of (start, kind, end) by start, in characters, end exclusive.

    Matches of one kind never overlap.  Kinds are listed in ``KINDS``; an ``entropy`` finding never
    overlaps another.  Null and empty texts give an empty array; every row is scanned on its own.
    """
    found = docs.withColumn("_text", F.coalesce(F.col(text), F.lit(""))).withColumns(
        {
            "_assign": F.expr(
                f"zip_with(regexp_extract_all(_text, {_literal(ASSIGN)}, 0), regexp_extract_all(_text, {_literal(ASSIGN)}, 1), (a, b) -> struct(a AS hit, b AS value))"
            ),
            "_access": F.expr(f"transform(regexp_extract_all(_text, '{ACCESS}', 0), m -> struct(m AS hit))"),
            "_hex": F.expr(f"transform(regexp_extract_all(_text, '{HEX}', 0), m -> struct(m AS hit))"),
        }
    )
    allowed = " OR ".join(f"m.hit RLIKE {_literal(p)}" for p in ALLOWED)
    random_ = f"NOT ({allowed}) AND {highest_entropy('m.hit')} >= CASE WHEN m.hit RLIKE '^[0-9a-fA-F]+$' THEN {HEX_BITS}D ELSE {WIDE_BITS}D END"
    base = F.concat(F.expr(_places("_assign", ASSIGN, 0, "length(m.value) >= 8")), F.expr(_places("_access", ACCESS, 1)), F.expr(_places("_hex", HEX, 2)))
    opened = found.withColumn("_base", base).drop("_assign", "_access", "_hex").withColumn("_open", F.expr(_UNCOVERED)).drop("_text")
    long_ = opened.withColumn("_long", F.expr(f"regexp_extract_all(_open, '{CANDIDATE}', 0)")).withColumn("_open", F.expr(_SUSPECT))
    left = long_.withColumn("_long", F.expr(f"transform(regexp_extract_all(_open, '{CANDIDATE}', 0), m -> struct(m AS hit))"))
    placed = left.withColumn("_random", F.expr(_places("_long", CANDIDATE, 3, random_, "_open"))).drop("_long", "_open")
    spans = F.expr("sort_array(_base || _random)")
    kinds = F.array(*map(F.lit, KINDS))
    named = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.get(kinds, s["rank"]).alias("kind"), s["end"].alias("end")))
    return placed.withColumn("secrets", named).drop("_base", "_random")


def redact_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every finding in the text by ``mask`` and drop the findings."""
    quoted = "'" + mask.replace("\\", "\\\\").replace("'", "\\'") + "'"
    cut = _masked(f"`{text}`", "secrets", f"CASE WHEN s.start >= done.at THEN {quoted} ELSE '' END")
    return docs.withColumn(text, F.expr(cut)).drop("secrets")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets_report(spark, folder: str) -> DataFrame:
    """Findings per document: how many of each pattern, and all places."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return scan_secrets(docs).select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(_joined(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
        number("entropy").alias("n_entropy"),
    )
