"""Finding credentials in texts by linking their parts, with built-in functions only.

A credential has up to three parts: an identifier, a secret and the endpoint that they open. Strong candidates are
always reported. Weak ones, such as a short password or a host, are reported only where their scope holds a
complementary part, at whatever distance: a secret beside an identifier or endpoint, or the other way round.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from fleetframe.llm.documents import with_document_key
from fleetframe.sources.scratch import materialise

# The kinds of candidate, in the order in which findings with one start are listed.
STRONG_KINDS = ("assign", "access", "hex", "url_login")
WEAK_KINDS = ("short_assign", "opaque", "login", "endpoint")
SECRET_KINDS = ("assign", "hex", "url_login", "short_assign", "opaque")

_ASSIGNED_VALUE_PATTERN = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ASSIGNMENT_PATTERN = (
    rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNED_VALUE_PATTERN}"
)
_LOGIN_PATTERN = rf"(?i)(?:user(?:_?name|_?id)?|login|(?:client|account|app|key)_?id){_ASSIGNED_VALUE_PATTERN}"
_OPAQUE_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}+={0,2}"
_ADDRESS_PATTERN = (
    r"(?:[a-z][a-z0-9+]{1,15}+://[A-Za-z0-9.-]++|\d{1,3}+(?:\.\d{1,3}+){3}(?!\.?\d))"
)
_ENDPOINT_PATTERN = rf"(?<![\w.]){_ADDRESS_PATTERN}(?::\d{{1,5}})?+(?![:@]\w)"
_URL_LOGIN_PATTERN = r"://[^\s:/@]++:[^\s/@]++@[A-Za-z0-9.-]++"
_SCOPE_BREAK_PATTERN = r"\n[\x20\t\r]*+(?:\[[^\]\n]*+\][\x20\t\r]*+)?(?=\n)"  # a blank line or a [section] heading
_BREAK_KIND = "scope_break"


class _Detector(NamedTuple):
    """A pattern, and a function that gives the kind of one of its matches, or null to discard that."""

    pattern: str
    kind_of: Callable[[Column], Column]


def _classify_assignment(match: Column) -> Column:
    value_length = length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
    return when(value_length >= 12, "assign").when(value_length >= 4, "short_assign")


def _classify_opaque(match: Column) -> Column:
    return when(
        match.rlike("[0-9]") & match.rlike("[a-z]") & match.rlike("[A-Z]"), "opaque"
    )


def _constant_kind(kind: str) -> Callable[[Column], Column]:
    return lambda match: lit(kind)


_DETECTORS = {
    "assignments": _Detector(_ASSIGNMENT_PATTERN, _classify_assignment),
    "access_keys": _Detector(r"AKIA[A-Z0-9]{14,}", _constant_kind("access")),
    "hex_runs": _Detector(r"[0-9a-f]{16,}", _constant_kind("hex")),
    "url_logins": _Detector(_URL_LOGIN_PATTERN, _constant_kind("url_login")),
    "opaque_runs": _Detector(_OPAQUE_PATTERN, _classify_opaque),
}
# These matter only beside a match of the above, and are not run on other texts.
_CONTEXT_DETECTORS = {
    "logins": _Detector(_LOGIN_PATTERN, _constant_kind("login")),
    "endpoints": _Detector(_ENDPOINT_PATTERN, _constant_kind("endpoint")),
    "scope_breaks": _Detector(_SCOPE_BREAK_PATTERN, _constant_kind(_BREAK_KIND)),
}


def _extract_matches(detector: _Detector) -> Column:
    return regexp_extract_all("text", lit(detector.pattern), 0)


def _measure_matches(name: str, detector: _Detector) -> Column:
    """The kind and length of each match in column ``name``, and the length of the gap before it."""

    def measure(match: Column, gap: Column) -> Column:
        kind = when(match.isNotNull(), detector.kind_of(match))
        return struct(
            kind.alias("kind"), length(match).alias("length"), length(gap).alias("gap")
        )

    return when(
        array_size(name) > 0, zip_with(name, split("text", detector.pattern), measure)
    )


def _scan_documents(documents: DataFrame) -> DataFrame:
    """For each document its ``matches``, one list per detector. They hold lengths, so no secret is written down."""
    matched = documents.withColumns(
        {name: _extract_matches(detector) for name, detector in _DETECTORS.items()}
    )
    is_suspect = array_size(concat(*_DETECTORS)) > 0
    matched = matched.withColumns(
        {
            name: when(is_suspect, _extract_matches(each))
            for name, each in _CONTEXT_DETECTORS.items()
        }
    )
    lists = (
        _measure_matches(name, detector)
        for name, detector in (_DETECTORS | _CONTEXT_DETECTORS).items()
    )
    return matched.select(
        "doc_id", "key", array_compact(array(*lists)).alias("matches")
    )


def _locate_candidates(scanned: DataFrame) -> DataFrame:
    """Each candidate's ``kind``, ``start``, ``end`` and ``scope``. The windows span one document at most."""
    suspects = scanned.filter(array_size("matches") > 0).dropDuplicates(["key"])
    lists = suspects.select("key", posexplode("matches").alias("detector", "matches"))
    matches = lists.select(
        "key", "detector", posexplode("matches").alias("ordinal", "match")
    )
    end = F.sum(col("match.gap") + col("match.length")).over(
        Window.partitionBy("key", "detector").orderBy("ordinal")
    )
    placed = matches.select(
        "key",
        "match.kind",
        (end - col("match.length")).alias("start"),
        end.alias("end"),
    )
    is_break = col("kind") == _BREAK_KIND
    scope = count_if(is_break).over(Window.partitionBy("key").orderBy("start"))
    return (
        placed.filter("kind IS NOT NULL").withColumn("scope", scope).filter(~is_break)
    )


def _flag_linked_candidates(candidates: DataFrame) -> DataFrame:
    """Mark the candidates that have a complementary part in their scope, and apart from themselves, as ``linked``.

    If any such part lies wholly before or after a candidate, the first to end or the last to start does. So no pairs
    are formed, however many candidates a scope has.
    """
    scope = Window.partitionBy("key", "scope")
    is_secret = col("kind").isin(*SECRET_KINDS)

    def is_apart_from_any(is_part: Column) -> Column:
        first_end = F.min(when(is_part, col("end"))).over(scope)
        last_start = F.max(when(is_part, col("start"))).over(scope)
        return (first_end <= col("start")) | (last_start >= col("end"))

    linked = when(is_secret, is_apart_from_any(~is_secret)).otherwise(
        is_apart_from_any(is_secret)
    )
    return candidates.select(
        "key", "kind", "start", "end", coalesce(linked, lit(False)).alias("linked")
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """For each input row its ``doc_id`` and ``findings``: a list of ``kind``, ``start``, ``end`` and ``linked``.

    A span is a pattern's whole match, in code points from 0 with the end exclusive. Each pattern is matched leftmost
    without overlaps, but spans of different kinds may overlap. Findings are listed by start, then in the order of
    ``STRONG_KINDS`` and ``WEAK_KINDS``. Parts are linked if they do not overlap and no blank line or [section] heading
    lies between them. Null and empty texts have no findings; repeated rows each get the same ones.
    """
    scanned = materialise(_scan_documents(with_document_key(docs)), "secret-candidates")
    reported = _flag_linked_candidates(_locate_candidates(scanned)).filter(
        col("linked") | col("kind").isin(*STRONG_KINDS)
    )
    rank = array_position(lit([*STRONG_KINDS, *WEAK_KINDS]), col("kind"))
    ranked = struct(
        "start",
        rank.alias("rank"),
        struct("kind", "start", "end", "linked").alias("finding"),
    )
    findings = reported.groupBy("key").agg(
        sort_array(collect_list(ranked))["finding"].alias("findings")
    )
    return scanned.join(findings, "key", "left").select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )
