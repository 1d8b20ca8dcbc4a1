"""Detect direct identifiers (PII) and their offsets in text using native DataFrame expressions."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PiiPattern:
    """A Java regex ``pattern``, which must not match the empty string, and a validator for its matches.

    ``marker`` is a substring that every match contains. Texts without it skip the regex search.
    """

    pattern: str | Column
    is_valid: Callable[[Column], Column] = F.isnotnull
    marker: str = ""


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_valid_ipv4(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."), lambda octet: octet.try_cast("double") <= 255
    )


def _is_valid_card(match: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = F.transform(F.split(F.reverse(_extract_digits(match)), ""), luhn_term)
    return F.when(
        F.length(_extract_digits(match)).between(16, 19),
        F.reduce(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0,
    )


def _is_valid_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(8, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep the search linear and
# prevent stack overflows on runs of a million letters or digits.
PII_PATTERNS: Mapping[str, PiiPattern] = {
    "email": PiiPattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        marker="@",
    ),
    "ip": PiiPattern(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_valid_ipv4
    ),
    "card": PiiPattern(r"[0-9](?:[ -]?[0-9])++", _is_valid_card),
    "phone": PiiPattern(r"\+[0-9][ ().0-9-]+[0-9]", _is_valid_phone, marker="+"),
}


def find_matches(
    texts: DataFrame, patterns: Mapping[str, PiiPattern], context_chars: int = 0
) -> DataFrame:
    """Find the valid, leftmost, non-overlapping matches of each kind in a DataFrame of ``text`` and its digest ``key``.

    Each row has ``key``, ``kind``, ``match``, ``start`` and exclusive ``end`` offsets in code points, the number
    of ``copies`` of its text, and up to ``context_chars`` characters ``before`` and ``after`` the match. Only
    matches are shuffled, not full texts, and matches from duplicate texts are merged first.
    """
    map_args = (
        arg
        for kind, spec in patterns.items()
        for arg in (F.lit(kind), _pieces(spec, context_chars))
    )
    by_position = Window.partitionBy("key", "kind").orderBy("place")
    match_length = F.length("piece.match")
    validity_checks = (
        F.when(F.col("kind") == kind, spec.is_valid(F.col("match")))
        for kind, spec in patterns.items()
    )
    return (
        texts.select("key", F.explode(F.create_map(*map_args)).alias("kind", "pieces"))
        .select("key", "kind", F.posexplode("pieces").alias("place", "piece"))
        .groupBy("key", "kind", "place", "piece")
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "end",
            F.sum(F.col("piece.gap") + match_length).over(by_position).cast("int"),
        )
        .select(
            "key",
            "kind",
            "piece.match",
            (F.col("end") - match_length).alias("start"),
            "end",
            "copies",
            F.col("piece.gap_end").alias("before"),
            F.lead("piece.gap_start").over(by_position).alias("after"),
        )
        .filter(F.col("match").isNotNull() & F.coalesce(*validity_checks))
    )


def _pieces(spec: PiiPattern, context_chars: int) -> Column:
    """Split ``text`` into (preceding gap, match) segments plus the trailing gap, or return null if nothing matches."""

    def build_segment(gap: Column, match: Column) -> Column:
        context = F.left(gap, F.lit(context_chars)).alias("gap_start"), F.right(
            gap, F.lit(context_chars)
        ).alias("gap_end")
        return F.struct(F.length(gap).alias("gap"), *context, match.alias("match"))

    text, pattern = F.col("text"), F.lit(spec.pattern)
    segments = F.zip_with(
        F.split(text, pattern), F.regexp_extract_all(text, pattern, 0), build_segment
    )
    return F.when(text.contains(spec.marker) & F.rlike(text, pattern), segments)
