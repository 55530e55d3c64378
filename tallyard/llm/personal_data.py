"""Regex detectors for PII and secrets: email and IP addresses, card and phone numbers, and keys."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.llm.expressions import let, total
from tallyard.llm.spans import find_match_spans


class Detector(NamedTuple):
    """Detection rule for one type of sensitive entity.

    Matches of ``pattern`` that fail ``is_valid`` are dropped; their substrings are not retried.
    ``may_occur`` is a cheap prefilter that must be true for every text containing a valid match.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    may_occur: Callable[[Column], Column] = F.isnotnull


def _contains_any(text: Column, *substrings: str) -> Column:
    """Check for any of the substrings with a byte search, which is much cheaper than a regex."""
    return reduce(or_, map(text.contains, substrings))


def _may_contain_card(text: Column) -> Column:
    return text.rlike(r"[0-9](?:[ -]?[0-9]){13}")


def _may_contain_secret(text: Column) -> Column:
    has_assignment = _contains_any(text, "=", ":") & text.rlike(r"""[=:] ?["']""")
    return (
        _contains_any(text, "AKIA", "ASIA", "AIza", "_", "k-", "xox", "-----BEGIN ")
        | has_assignment
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_valid_card_number(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid(digits: Column) -> Column:
        return F.size(digits).between(14, 19) & (
            total(F.transform(digits, luhn_value)) % 10 == 0
        )

    return let(F.split(F.reverse(_extract_digits(value)), ""), is_valid)


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        may_occur=lambda text: text.contains("@"),
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_valid_ipv4,
        lambda text: text.rlike(r"\.[0-9]++\.[0-9]++\.[0-9]"),
    ),
    Detector(
        "card", r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number, _may_contain_card
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
        lambda text: text.contains("+"),
    ),
)

# Matches the documented formats of common access keys and tokens, PEM private key blocks, and
# quoted values assigned to a name like "password".
SECRET_DETECTOR = Detector(
    "secret",
    r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[0-9A-Z]{16}|AIza[\w-]{35}|gh[pousr]_\w{30,}+"
    r"|[sr]k[-_](?=[\w-]{0,40}[0-9])[\w-]{20,}+|xox[abprs]-[\w-]{10,}+)"
    r"|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*+(?:-----END [A-Z ]++-----)?"
    r"""|(?i:api_?key|password|secret|token) ?[=:] ?["'][^\s"']{8,}+["']""",
    may_occur=_may_contain_secret,
)


def detect_entities(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return the entities found in a text, sorted by ``start`` and then by detector order.

    Each entity is a struct of ``start``, ``rank`` (the detector's index), ``end``, ``kind`` and
    ``value``. Entities of different kinds may overlap.
    """

    def run_detector(text: Column, rank: int, detector: Detector) -> Column:
        valid_matches = F.filter(
            find_match_spans(text, detector.pattern),
            lambda m: detector.is_valid(m["value"]),
        )
        spans = F.transform(
            valid_matches,
            lambda m: build_labelled_span(m, rank, detector.kind, m["value"]),
        )
        return F.when(detector.may_occur(text), spans).otherwise(F.array())

    def run_all_detectors(text: Column) -> Column:
        return F.concat(
            *(
                run_detector(text, *ranked_detector)
                for ranked_detector in enumerate(detectors)
            )
        )

    return F.sort_array(let(text, run_all_detectors))


def build_labelled_span(match: Column, rank: int, kind: str, value: Column) -> Column:
    """Build a span struct. Its field order determines how spans are sorted."""
    return F.struct(
        match["start"].alias("start"),
        F.lit(rank).alias("rank"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        value.alias("value"),
    )
