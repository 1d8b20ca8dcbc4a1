"""Redact PII, along with terms that could re-identify it, based on information content.

Redacting an address is not enough if a surname that always co-occurs with it remains. Following
Sanchez and Batet's C-sanitisation, a term's *disclosure* of a protected entity is their pointwise mutual
information divided by the entity's information content: 0 if the term is independent of the entity, and close
to 1 if it only occurs with that entity. Probabilities are estimated from word counts over the full corpus.

This module uses only DataFrame expressions; no Python runs on the executors.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loangauge.llm.frames import (
    digest,
    pack_row,
    prefilter_by_keys,
    sparse_lookup_join,
    to_valid_text,
    unpack_row,
)
from loangauge.llm.identifiers import PII_PATTERNS, PiiPattern, find_matches
from loangauge.operators.joins import lookup_join
from loangauge.session import materialize

ACTIONS = GENERALISED, REMOVED = "generalised", "removed"
WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
MAX_STEM_LENGTH = 3


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings that define the protected entities and the disclosure threshold.

    Each distinct match of one of the ``identifiers`` is a protected entity. A word co-occurs with an entity if it
    is within ``reach`` characters of it. A term is sanitised if its disclosure is at least ``threshold``.
    ``unseen_uses`` is a pseudocount added to every term's frequency, so a term seen once scores lower than one
    seen often, while an entity that occurs only once is still protected.
    """

    identifiers: Mapping[str, PiiPattern] = field(default_factory=lambda: PII_PATTERNS)
    threshold: float = 0.95
    unseen_uses: float = 0.25
    reach: int = 60


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    text: str = "text",
) -> DataFrame:
    """Add ``spans``, the PII spans found in the full text, and ``sanitised``, the redacted text.

    A span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. A direct identifier is replaced with
    ``[kind]``. A revealing term is sanitised in every document, even those without the entity: it is
    ``generalised`` to a prefix plus ``*``, or ``removed`` if that form also reaches the disclosure threshold.

    Identifiers of different kinds may overlap. All are listed in order of start offset, but one nested inside
    another gets no placeholder. Null text yields no spans and an empty string. Identical texts give identical
    results. Other columns are preserved regardless of their names, and empty input returns an empty DataFrame.
    """
    texts_df = _texts(docs, text)
    pii_matches_df = materialize(
        find_matches(texts_df, policy.identifiers, policy.reach + 1)
    )
    term_matches_df = _find_term_matches(
        texts_df, _compute_revealing_terms(texts_df, pii_matches_df, policy)
    )
    joined_df = sparse_lookup_join(
        pack_row(docs, key=digest(to_valid_text(text))),
        _build_edits(pii_matches_df.unionByName(term_matches_df)),
        "key",
    )
    original = to_valid_text(F.col("row")[text])
    sanitised = F.when(F.col("spans").isNull(), original).otherwise(
        _apply_edits(original)
    )
    return unpack_row(
        joined_df, spans=F.coalesce("spans", F.array()), sanitised=sanitised
    )


def find_revealing_terms(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    text: str = "text",
) -> DataFrame:
    """Return the lowercased terms that ``sanitise`` redacts, for review: ``term``, ``disclosure`` and ``action``."""
    texts_df = _texts(docs, text)
    return _compute_revealing_terms(
        texts_df,
        materialize(find_matches(texts_df, policy.identifiers, policy.reach + 1)),
        policy,
    )


def _texts(docs: DataFrame, text: str) -> DataFrame:
    return docs.select(to_valid_text(text).alias("text")).withColumn(
        "key", digest("text")
    )


def _extract_words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHARACTER}++"), 0)


def _generalise_word(word: Column | str) -> Column:
    """Mask a word as a prefix of at most half its length, followed by ``*``."""
    return F.concat(
        F.left(word, F.least(F.lit(MAX_STEM_LENGTH), (F.length(word) / 2).cast("int"))),
        F.lit("*"),
    )


def _explode_term_forms(word_col: str) -> Column:
    return F.explode(
        F.array(F.lower(word_col), F.lower(_generalise_word(word_col)))
    ).alias("term")


def _compute_revealing_terms(
    texts_df: DataFrame, pii_matches_df: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    word_counts_df = (
        texts_df.select(F.explode_outer(_extract_words("text")).alias("word"))
        .groupBy("word")
        .count()
        .dropna()
    )
    vocabulary_df = materialize(word_counts_df)
    total_words = vocabulary_df.agg(F.sum("count")).first()[0] or 1
    term_counts_df = (
        vocabulary_df.select(_explode_term_forms("word"), "count")
        .groupBy("term")
        .agg(F.sum("count").alias("uses"))
    )

    # The highest corpus frequency at which a term still reaches the threshold for an entity. Keeping only
    # the entity with the highest bound reduces even the most frequent term to one row before the join.
    max_term_count = F.col("together") * F.pow("chance", policy.threshold - 1)
    top_entity_df = (
        _count_co_occurrences(pii_matches_df, policy)
        .withColumn("chance", F.col("entity_words") / total_words)
        .groupBy("term")
        .agg(F.max(F.struct(max_term_count, "together", "chance")).alias("entity"))
    )
    p_entity_given_term = F.least(
        F.col("entity.together") / (F.col("uses") + policy.unseen_uses), F.lit(1.0)
    )
    disclosure = F.try_divide(
        F.log(p_entity_given_term / F.col("entity.chance")), -F.log("entity.chance")
    )
    scored_df = top_entity_df.join(term_counts_df, "term").select(
        "term", disclosure.alias("disclosure")
    )
    revealing_df = materialize(
        scored_df.filter(F.col("disclosure") >= policy.threshold)
    )

    is_generalised = F.col("term").endswith("*")
    unsafe_forms_df = revealing_df.filter(is_generalised).select(
        F.col("term").alias("form"), F.lit(REMOVED).alias("action")
    )
    terms_df = lookup_join(
        revealing_df.filter(~is_generalised).withColumn(
            "form", _generalise_word("term")
        ),
        unsafe_forms_df,
        ["form"],
    )
    return terms_df.select(
        "term", "disclosure", F.coalesce("action", F.lit(GENERALISED)).alias("action")
    )


def _count_co_occurrences(
    pii_matches_df: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Count co-occurrences per entity and term (``together``) and total context words per entity (``entity_words``)."""

    def trim_partial_word(context_col: str, pattern: str) -> Column:
        return F.when(
            F.length(context_col) > policy.reach,
            F.regexp_replace(context_col, pattern, ""),
        ).otherwise(F.col(context_col))

    contexts = trim_partial_word("before", rf"\A{WORD_CHARACTER}+"), trim_partial_word(
        "after", rf"{WORD_CHARACTER}+\z"
    )
    context_words_df = pii_matches_df.withColumn(
        "around", F.concat_ws(" ", *contexts)
    ).select(
        F.concat_ws(":", "kind", F.lower("match")).alias("entity"),
        "copies",
        F.explode(_extract_words("around")).alias("word"),
    )
    pair_counts_df = (
        context_words_df.select("*", _explode_term_forms("word"))
        .groupBy("entity", "term")
        .agg(F.sum("copies").alias("together"))
    )
    return lookup_join(
        pair_counts_df,
        context_words_df.groupBy("entity").agg(F.sum("copies").alias("entity_words")),
        ["entity"],
    )


def _find_term_matches(texts_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Find matches of revealing terms. A join first limits each text's regex search to the terms it contains."""
    words_df = texts_df.select(
        "key", F.explode_outer(_extract_words("text")).alias("word")
    ).withColumn("term", F.lower("word"))
    words_by_action = (
        F.collect_set(F.when(F.col("action") == action, F.col("word"))).alias(action)
        for action in ACTIONS
    )
    matched_words_df = materialize(
        lookup_join(
            prefilter_by_keys(words_df, terms_df, "term"),
            terms_df.select("term", "action"),
            ["term"],
        )
        .filter(F.col("action").isNotNull())
        .groupBy("key")
        .agg(*words_by_action)
    )

    def build_pattern(words_col: str) -> PiiPattern:
        regex_parts = (
            F.lit(f"(?<!{WORD_CHARACTER})(?:"),
            F.array_join(words_col, "|"),
            F.lit(f")(?!{WORD_CHARACTER})"),
        )
        return PiiPattern(F.when(F.size(words_col) > 0, F.concat(*regex_parts)))

    affected_df = lookup_join(
        prefilter_by_keys(texts_df, matched_words_df, "key"), matched_words_df, ["key"]
    ).filter(F.col(REMOVED).isNotNull())
    return find_matches(
        affected_df, {action: build_pattern(action) for action in ACTIONS}
    )


def _build_edits(matches_df: DataFrame) -> DataFrame:
    """Aggregate matches into ``spans`` and ``edits`` per text. Each edit is a range to keep, then a replacement."""
    kind = F.col("kind")
    is_term = kind.isin(*ACTIONS)
    window = Window.partitionBy("key").orderBy("start", F.desc("end"), is_term, "kind")
    prev_max_end = F.zeroifnull(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    is_outermost = F.col("end") > F.col("covered")
    replacement = (
        F.when(kind == GENERALISED, _generalise_word("match"))
        .otherwise(F.format_string("[%s]", kind))
        .alias("mark")
    )
    return (
        matches_df.withColumn("covered", prev_max_end)
        .filter(is_outermost | ~is_term)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias(
                "spans"
            ),
            F.sort_array(
                F.collect_list(
                    F.when(is_outermost, F.struct("covered", "start", replacement))
                )
            ).alias("edits"),
            F.max("end").alias("last_end"),
        )
    )


def _apply_edits(text: Column) -> Column:
    """Apply ``edits`` to the text. Slicing a character array is linear, whereas ``substring`` would rescan the text."""

    def rebuild_text(characters: Column) -> Column:
        def render_edit(edit: Column) -> Column:
            unchanged_chars = F.slice(
                characters,
                edit.covered + 1,
                F.greatest(edit.start - edit.covered, F.lit(0)),
            )
            return F.concat(F.array_join(unchanged_chars, ""), edit.mark)

        return F.concat(
            F.array_join(F.transform("edits", render_edit), ""),
            F.substr(text, F.col("last_end") + 1),
        )

    return F.transform(F.array(F.split(text, "")), rebuild_text)[0]
