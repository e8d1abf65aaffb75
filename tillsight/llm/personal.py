"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust their score.

Everything runs as column expressions inside the scan: no shuffle and no Python
on the executors. Each pattern starts only where a longer run could not have
started earlier (or where the last match ended), so long runs of letters or
digits take time in proportion to their length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import sketch

CONTEXT_CHARS = 40
AFTER_CHARS = 20
MIN_SCORE = 0.5


@dataclass(frozen=True)
class Detector:
    """One kind of personal data.

    ``plain`` detectors report every confirmed match. The others report a match
    whose ``score``, raised by ``bonus`` if it has context, reaches
    ``MIN_SCORE``, and which overlaps no span reported before.

    A match has context if ``context`` occurs in the ``CONTEXT_CHARS`` characters
    before it. Unless it must stand ``adjacent``, the ``AFTER_CHARS`` characters
    after it count too, as in "(mobile)", and context before it also passes from
    match to match over short gaps, so it holds for a list of any length.
    """

    kind: str
    pattern: str
    confirmed: Callable[[Column], Column]
    gate: str
    plain: bool = False
    score: float = 0.6
    context: str = ""
    bonus: float = 0.3
    adjacent: bool = False


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _byte_parts(match: Column) -> Column:
    part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)"
    return match.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _luhn(least: int, most: int) -> Callable[[Column], Column]:
    return lambda match: F.length(_digits(match)).between(least, most) & F.call_function("luhn_check", _digits(match))


def _mod_97(match: Column) -> Column:
    """The check of international account numbers: letters count from 10, the first four characters go last."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _any(match: Column) -> Column:
    return F.lit(True)


def _last(text: Column) -> Column:
    return F.right(text, F.lit(CONTEXT_CHARS))


_LOCAL = "[A-Za-z0-9._%+-]"
DETECTORS = (
    Detector("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", _any, "@", plain=True),
    Detector("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", _byte_parts, "[0-9]", plain=True),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _luhn(14, 19), "[0-9]", plain=True),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(10, 15), r"\+[0-9]",
             plain=True),
    # A card or phone number next to other digits, which the wider patterns above take as one run.
    Detector("card", r"(?<![0-9])(?:[3-6][0-9]{12,18}|[3-6][0-9]{3}(?:[\x20-][0-9]{4}){3})(?![0-9])", _luhn(13, 19),
             "[0-9]", context="card|visa|credit|debit"),
    Detector("phone", r"\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{4}(?![0-9])",
             lambda m: F.length(_digits(m)).between(10, 15), r"\+[0-9]"),
    Detector("phone", r"(?<![0-9+-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9-])", _any, "[0-9]",
             score=0.3, context="phone|tel|call|mobile|fax|contact"),
    Detector("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", _mod_97, "[A-Z]{2}[0-9]{2}",
             score=0.5, context="iban|account|bank|konto|compte|cuenta"),
    Detector("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _any, "[0-9]", score=0.3,
             context="ssn|social security|national id"),
    Detector("secret", r"\bAKIA[0-9A-Z]{16}\b", _any, "AKIA"),
    Detector("secret", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]{0,64}[0-9])[A-Za-z0-9_-]{16,}+", _any, "[0-9]", score=0.2,
             context="(?:password|passwd|token|secret|api[_ -]?key)[\\x20\"':=]{1,6}$", adjacent=True),
)
KINDS = tuple(dict.fromkeys(d.kind for d in DETECTORS))

_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,text:string,score:double,plain:boolean>>"


def _proposals(text: Column, detector: Detector) -> Column:
    """All confirmed, well scored matches of one pattern with their positions in code points."""
    matches = F.regexp_extract_all(text, F.lit(detector.pattern), F.lit(0))
    gaps = F.split(text, detector.pattern, -1)
    columns = [gaps.alias("gap"), matches.alias("match")]
    if detector.context and not detector.adjacent:
        columns.append(F.slice(gaps, 2, F.greatest(F.lit(0), F.size(gaps) - 1)).alias("after"))
    pieces = F.arrays_zip(*columns)

    def step(walked: Column, piece: Column) -> Column:
        start = walked["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        score, near, before = F.lit(detector.score), F.lit(False), F.lit("")
        if detector.context:
            before = _last(F.concat(walked["before"], _last(piece["gap"])))
            near = F.lower(before).rlike(detector.context)
            if not detector.adjacent:
                near = near | (walked["near"] & (F.length(piece["gap"]) <= CONTEXT_CHARS))
            told = near if detector.adjacent else near | F.coalesce(
                F.lower(F.left(piece["after"], F.lit(AFTER_CHARS))).rlike(detector.context), F.lit(False))
            score = score + F.when(told, detector.bonus).otherwise(0.0)
            before = _last(F.concat(before, F.coalesce(piece["match"], F.lit(""))))
        good = piece["match"].isNotNull() & detector.confirmed(piece["match"])
        if not detector.plain:
            good = good & (score >= MIN_SCORE)
        span = F.struct(start.alias("start"), F.lit(KINDS.index(detector.kind)).alias("rank"), end.alias("end"),
                        F.lit(detector.kind).alias("kind"), piece["match"].alias("text"), score.alias("score"),
                        F.lit(detector.plain).alias("plain"))
        spans = F.when(good, F.concat(walked["spans"], F.array(span))).otherwise(walked["spans"])
        return F.struct(end.alias("at"), near.alias("near"), before.alias("before"), spans.alias("spans"))

    none = F.array().cast(_SPAN)
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("near"), F.lit("").alias("before"), none.alias("spans"))
    walked = F.aggregate(pieces, start, step)["spans"]
    return F.when(text.rlike(detector.gate), F.when(F.size(matches) > 0, walked).otherwise(none)).otherwise(none)


def _apart(spans: Column, earlier: Column) -> Column:
    return F.filter(spans, lambda s: ~F.exists(earlier, lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"])))


def find_personal_data(docs: DataFrame, text: str = "text", spans: str = "personal_data") -> DataFrame:
    """Add an array of all spans of personal data in every whole text, by start and then kind.

    A span has start and end (code points, end exclusive), kind, text, score and
    ``plain``: whether its pattern and checksum alone decide. Missing and empty
    texts get an empty array; equal rows get equal arrays; all other columns
    stay, one named like ``spans`` is replaced.
    """
    return sketch.brought_back(_with_spans(sketch.set_aside(docs, text), text, spans), docs.columns, spans)


def _with_spans(docs: DataFrame, text: str, spans: str) -> DataFrame:
    whole = F.coalesce(F.col(text), F.lit(""))
    columns = []
    for i, detector in enumerate(DETECTORS):
        docs = docs.withColumn(f"_found_{i}", _proposals(whole, detector))
        columns.append(f"_found_{i}")
    plain = [c for c, d in zip(columns, DETECTORS) if d.plain]
    docs = docs.withColumn("_spans", F.concat(*plain))
    for column in columns[len(plain):]:
        docs = docs.withColumn("_spans", F.when(F.size(column) > 0, F.concat("_spans", _apart(
            F.col(column), F.col("_spans")))).otherwise(F.col("_spans")))
    return docs.withColumn(spans, F.array_sort("_spans")).drop("_spans", *columns)


def span_codes(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
