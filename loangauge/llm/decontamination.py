"""Detect benchmark items in a corpus, including variants with different numbers, names or units.

Items and documents are split into sliding windows (n-grams) of both template tokens and literal words, then
joined on the window hash. Windows that align at the same offset form a run. A run counts only if its slots are
*consistent*: values repeated in the item are repeated in the document, and distinct values remain distinct.

Text shared by many items, such as instructions, does not identify any one of them. Those windows are excluded
from the join, which bounds the fan-out per document window regardless of benchmark size. An item with too few
distinctive words to fill a window is matched in full instead.

A fixed-size Bloom filter over the benchmark's windows prunes most of the corpus before the join.
It has no false negatives, so a larger benchmark increases cost without reducing recall.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loangauge.llm.batches import map_texts
from loangauge.llm.frames import (
    digest,
    pack_row,
    sparse_lookup_join,
    to_valid_text,
    unpack_row,
)
from loangauge.llm.question_templates import (
    TOKENIZATIONS_SCHEMA,
    WINDOWS_SCHEMA,
    whole_readings,
    extract_windows,
)
from loangauge.operators.joins import lookup_join
from loangauge.operators.ordering import top_n_per_group
from loangauge.session import materialize

PASSAGE_KEYS = ["key", "is_template", "passage"]
TOKENIZATION_KEYS = [*PASSAGE_KEYS, "form", "family", "length"]


@dataclass(frozen=True)
class Decontaminator:
    """Flag or remove documents that overlap with the items in ``benchmark``.

    A document is contaminated if it has a consistent run with ``min_words`` of an item's distinctive words, or runs
    that together cover ``min_coverage`` of the item, within a passage whose matches are at most ``max_gap`` words apart.
    All thresholds are inclusive. Setting ``min_consistency`` below 1 tolerates values that the item repeats by
    coincidence. The Bloom filter has ``2 ** filter_bits`` bits; allow at least 100 bits per benchmark word.

    An item's distinctive words are those outside any window shared by more than ``max_sharing`` distinct items. An item
    with fewer than ``window`` of them must match in full, and one of up to three words must match the entire document.
    Items with the same template are distinguished by their literal words; a match with unseen values reports the first.

    Case and punctuation are ignored, so null texts and texts without words never match. Duplicate items count once,
    and identical documents get identical results. An item with a null id is matched but omitted from ``item_ids``.
    Other columns pass through unchanged, and empty input produces empty output.
    """

    benchmark: DataFrame
    window: int = 6
    min_words: int = 13
    min_coverage: float = 0.7
    min_consistency: float = 0.8
    max_gap: int = 100
    max_sharing: int = 8
    filter_bits: int = 26
    item_id: str = "item_id"
    item_text: str = "text"

    def flag(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a document-level ``contaminated`` flag, the matched ``item_ids`` and the best match's ``coverage``.

        ``reparameterised`` is true if the best match uses different numbers, names or units than its item.
        """
        return unpack_row(
            self._with_leaks(docs, text),
            contaminated=F.col("coverage").isNotNull(),
            item_ids=F.coalesce("item_ids", F.array()),
            coverage=F.zeroifnull("coverage"),
            reparameterised=F.coalesce("reparameterised", F.lit(False)),
        )

    def keep_clean(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Return the uncontaminated rows unchanged."""
        return unpack_row(
            self._with_leaks(docs, text).filter(F.col("coverage").isNull())
        )

    def _with_leaks(self, docs: DataFrame, text: str) -> DataFrame:
        tokenizations = self._readings()
        forms = top_n_per_group(
            tokenizations, ["form"], [F.asc_nulls_last("id"), "text"], 1
        ).drop("position")
        tokens = self._aligned_tokens(
            docs.select(to_valid_text(text).alias("text")), self._own_windows(forms)
        )
        form_item_ids = (
            tokenizations.filter("NOT is_template")
            .union(forms.filter("is_template"))
            .select("form", "id")
        )
        return sparse_lookup_join(
            pack_row(docs, key=digest(to_valid_text(text))),
            self._leaks(self._runs(tokens), form_item_ids),
            "key",
        )

    def _readings(self) -> DataFrame:
        """Tokenize each item literally and as a template. ``form`` is the token hash and ``family`` the template hash."""
        items = self.benchmark.select(
            F.col(self.item_id).alias("id"), to_valid_text(self.item_text).alias("text")
        )
        tokenized = items.withColumn(
            "both", map_texts(F.col("text"), whole_readings, TOKENIZATIONS_SCHEMA)
        )
        tokenizations = tokenized.select(
            "id", "text", F.get("both.hash", 1).alias("family"), F.inline("both")
        )
        return materialize(
            tokenizations.withColumnRenamed("hash", "form").drop("position")
        )

    def _own_windows(self, forms: DataFrame) -> DataFrame:
        """Return each form's distinctive windows, falling back to the full form. Only fallback rows have an ``opening``.

        ``length`` is the form's number of distinctive tokens. Within a window they span ``own_from`` to ``own_to``.
        """
        width = self.window
        is_shared = F.col("sharing").isNotNull()
        windows_col = map_texts(
            F.col("text"), lambda items: extract_windows(items, width), WINDOWS_SCHEMA
        )
        form_windows = forms.select(
            "form",
            "family",
            F.col("is_template").alias("reading"),
            F.inline(windows_col),
        )
        form_windows = materialize(form_windows.filter("is_template = reading"))
        form_counts = form_windows.groupBy("hash").agg(
            F.count_distinct("form").alias("sharing")
        )

        by_form = Window.partitionBy("form")
        shared_position = F.when(is_shared, F.col("position"))
        prev_shared = F.max(shared_position).over(
            by_form.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
        )
        next_shared = F.min(shared_position).over(by_form.orderBy(F.desc("position")))
        shared_token_count = F.sum(
            F.when(is_shared, F.col("position") + width - F.col("own_from")).otherwise(
                0
            )
        )
        distinctive_windows = (
            lookup_join(
                form_windows,
                form_counts.filter(F.col("sharing") > self.max_sharing),
                ["hash"],
            )
            .withColumns(
                {
                    "own_from": F.greatest(prev_shared + width, "position"),
                    "own_to": F.least(next_shared, "length") - 1,
                }
            )
            .withColumn("length", F.col("length") - shared_token_count.over(by_form))
            .filter(~is_shared & (F.col("length") >= width))
            .select(
                "form",
                "family",
                "hash",
                "position",
                "length",
                "slots",
                "own_from",
                "own_to",
            )
            .withColumn("opening", F.lit(None).cast("long"))
        )
        # A very short template would match too many sentences, so short items are only matched literally.
        fallback_forms = forms.join(distinctive_windows, "form", "left_anti").filter(
            ~F.col("is_template") | (F.col("length") >= width)
        )
        full_windows = fallback_forms.selectExpr(
            "form",
            "family",
            "form",
            "0",
            "length",
            "slots",
            "0",
            "length - 1",
            "opening",
        )
        return materialize(distinctive_windows.union(full_windows))

    def _aligned_tokens(self, texts: DataFrame, item_windows: DataFrame) -> DataFrame:
        """Return each distinctive token matched by a text, with its offset ``shift`` and ``old`` and ``new`` slot values."""
        posting = F.struct(
            "form", "family", "length", "position", "slots", "own_from", "own_to"
        )
        inverted_index = item_windows.groupBy("hash").agg(
            F.collect_list(posting).alias("places")
        )

        def can_reach_threshold(posting: Column) -> Column:
            """Prune before exploding to one row per token, since most matches are common phrases too short to count."""
            return (F.col("matched") >= self.min_words) | (
                F.col("matched") / posting.length >= self.min_coverage
            )

        return (
            lookup_join(self._passages(texts, item_windows), inverted_index, ["hash"])
            .select(
                *PASSAGE_KEYS,
                "found_at",
                "found_slots",
                F.inline(F.filter("places", can_reach_threshold))
            )
            .select("*", F.posexplode("slots").alias("step", "old"))
            .withColumn("new", F.get("found_slots", "step"))
            .filter("position + step BETWEEN own_from AND own_to")
            .selectExpr(
                *TOKENIZATION_KEYS,
                "found_at - position AS shift",
                "position + step AS token",
                "old",
                "new"
            )
            .distinct()
        )

    def _passages(self, texts: DataFrame, item_windows: DataFrame) -> DataFrame:
        """Group each text's matching windows by ``passage``. ``matched`` is an upper bound on its matched tokens."""
        candidates = texts.select(
            digest("text").alias("key"),
            self._filtered_windows(item_windows).alias("windows"),
        )
        known_hashes = item_windows.select(
            "hash", F.lit(True).alias("is_known")
        ).distinct()
        by_position = Window.partitionBy("key", "is_template").orderBy("found_at")
        num_tokens = F.size("found_slots")
        added_tokens = F.when(num_tokens > self.window, num_tokens).otherwise(
            F.least("step", F.lit(self.window))
        )
        return materialize(
            lookup_join(
                candidates.select("key", F.inline("windows")), known_hashes, ["hash"]
            )
            .filter("is_known")
            .selectExpr(
                "key",
                "is_template",
                "hash",
                "position AS found_at",
                "slots AS found_slots",
            )
            .distinct()
            .withColumn("step", F.col("found_at") - F.lag("found_at").over(by_position))
            .withColumn(
                "passage",
                F.count_if(F.col("step") > self.window + self.max_gap).over(
                    by_position
                ),
            )
            .withColumn(
                "matched", F.sum(added_tokens).over(Window.partitionBy(PASSAGE_KEYS))
            )
        )

    def _filtered_windows(self, item_windows: DataFrame) -> Column:
        """Return a column of the windows of ``text`` that pass the benchmark's Bloom filter."""
        width = self.window
        bit_mask = 2**self.filter_bits - 1
        bitset_words = (
            item_windows.select(
                F.explode(F.array_compact(F.array("hash", "opening"))).alias("hash")
            )
            .groupBy(F.shiftright(F.col("hash").bitwiseAND(bit_mask), 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(hash & 63)))").alias("bits"))
            .toArrow()
        )
        full_windows = item_windows.filter("opening IS NOT NULL")
        full_lengths = [
            length for (length,) in full_windows.select("length").distinct().collect()
        ]
        bitset = np.zeros(bit_mask // 64 + 1, np.int64)
        bitset[bitset_words["word"].to_numpy()] = bitset_words["bits"].to_numpy()
        broadcast_bitset = item_windows.sparkSession.sparkContext.broadcast(bitset)

        def might_contain(hashes: np.ndarray) -> np.ndarray:
            bit_indices = hashes.view(np.int64) & bit_mask
            return (
                broadcast_bitset.value[bit_indices >> 6] >> (bit_indices & 63)
            ) & 1 == 1

        def extract_candidates(texts: list[str]) -> pa.Array:
            return extract_windows(texts, width, might_contain, full_lengths)

        return map_texts(F.col("text"), extract_candidates, WINDOWS_SCHEMA)

    def _runs(self, tokens: DataFrame) -> DataFrame:
        """Return the consistent runs. Slot values map one-to-one if pairs do not outnumber the values on either side."""

        def count_distinct_slots(value: Column) -> Column:
            return F.size(F.collect_set(F.when(F.col("old") != 0, value)))

        old, new = F.col("old"), F.col("new")
        return (
            tokens.groupBy(*TOKENIZATION_KEYS, "shift")
            .agg(
                F.collect_list("token").alias("tokens"),
                F.count_if(old == new).alias("own_words"),
                F.bool_or(old != new).alias("reparameterised"),
                F.least(count_distinct_slots(old), count_distinct_slots(new)).alias(
                    "values"
                ),
                count_distinct_slots(F.struct(old, new)).alias("pairs"),
            )
            .filter(F.col("values") >= self.min_consistency * F.col("pairs"))
        )

    def _leaks(self, runs: DataFrame, form_item_ids: DataFrame) -> DataFrame:
        """Return each contaminated text's best match and the item ids of all its matched forms."""
        covered_token_count = F.size(
            F.array_distinct(F.flatten(F.collect_list("tokens")))
        )
        matches = (
            runs.groupBy(TOKENIZATION_KEYS)
            .agg(
                (covered_token_count / F.col("length")).alias("coverage"),
                F.max("own_words").alias("own_words"),
                F.bool_or("reparameterised").alias("reparameterised"),
            )
            .filter(
                (F.col("own_words") >= self.min_words)
                | (F.col("coverage") >= self.min_coverage)
            )
            .withColumn(
                "only_as_template",
                F.bool_and("is_template").over(Window.partitionBy("key", "family")),
            )
        )
        matched_ids = F.collect_list(
            F.when(~F.col("is_template") | F.col("only_as_template"), F.col("ids"))
        )
        best_match = F.max(
            F.struct("coverage", (~F.col("reparameterised")).alias("is_verbatim"))
        )
        return (
            lookup_join(
                matches,
                form_item_ids.groupBy("form").agg(F.collect_set("id").alias("ids")),
                ["form"],
            )
            .groupBy("key")
            .agg(
                F.sort_array(F.array_distinct(F.flatten(matched_ids))).alias(
                    "item_ids"
                ),
                best_match["coverage"].alias("coverage"),
                (~best_match["is_verbatim"]).alias("reparameterised"),
            )
        )
