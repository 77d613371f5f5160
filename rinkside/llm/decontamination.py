"""Find benchmark passages in documents with a prefix-filtered set join, entirely in Spark SQL.

Each window of a benchmark item is a set of word shingles with their offsets. A passage containing
enough of them must contain one of the rarest few, the window's prefix (Chaudhuri et al., 2006).
Shingles are therefore ordered by corpus frequency, and documents are joined on prefix shingles
only. The offset then aligns the window with the document; out-of-bounds candidates are dropped,
and the rest are verified word by word.

The corpus is scanned twice, once to count and once to join, and no text is shuffled. Document
shingles first pass through a Bloom-style prefilter: a broadcast bitmap of bounded size with no
false negatives and few false positives. Hashes are only used to generate candidates, so collisions
cannot change the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkside.llm.frames import wrap_rows_in_struct, doc_keys, sanitize_text
from rinkside.session import broadcast_if_small, materialize

# Uses a positive character class, since Java matches a negated list of ranges many times slower.
WORD = r"[0-9a-z\P{ASCII}]+"
# The prefilter bitmap has at most 2**SIEVE_BITS rows of 64 bits each.
SIEVE_BITS = 20
# Documents are processed in chunks of this many words, so no row carries an entire long document.
RUN_WORDS = 256
MAX_BROADCAST_WINDOWS = 200_000

_DOC_KEY = ["doc_order", "text_id"]


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a passage to a benchmark window of `window_words` words.

    The passage must be as long as the window and contain at least the fraction `containment` of its
    `shingle_words`-word shingles at the same offsets. A containment of 1 requires an exact match.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "windows and shingles need a word, and containment is in (0, 1]"
            )


EXACT_WINDOWS = MatchConfig()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = EXACT_WINDOWS
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` and the matched `spans` and `item_ids` per row of `docs`.

    A-Z are lowercased, and non-alphanumeric ASCII characters separate words. An item shorter than
    a window forms a single window. Spans are zero-based, half-open word ranges from `start` to
    `end`, and `n_hit` is the number of words covered by any span.

    A null or empty text has no words, and long texts are never truncated. Duplicate documents and
    those with a null id each get an output row. Items with the same `item_id` count as one, and
    items with a null id still match but are not listed. An empty benchmark matches nothing, empty
    `docs` gives an empty result, and extra columns are ignored.
    """
    return _compute_contamination(docs, benchmark, config).drop(*_DOC_KEY)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = EXACT_WINDOWS
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no match, preserving all columns."""
    contaminated = (
        _compute_contamination(docs, benchmark, config)
        .filter("n_hit > 0")
        .select(_DOC_KEY)
        .distinct()
    )
    keys = broadcast_if_small(materialize(contaminated))
    return (
        wrap_rows_in_struct(docs, doc_keys())
        .join(keys, _DOC_KEY, "left_anti")
        .select("row.*")
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    windows = materialize(_build_windows(benchmark, config.window_words))
    window_shingles = materialize(_window_shingles(windows, config))
    widths = window_shingles.agg(F.collect_set("width")).first()[0] or [
        config.shingle_words
    ]
    doc_shingles = _document_shingles(docs, widths, config)

    frequencies = (
        _apply_shingle_prefilter(doc_shingles, window_shingles)
        .filter("is_sought")
        .groupBy("shingle")
        .count()
    )
    prefixes = materialize(_select_prefix_shingles(window_shingles, frequencies))
    # Also keep each document's first row, so the same pass provides its word count.
    is_first = (F.col("place") == 0) & (F.col("width") == widths[0])
    context_radius = config.window_words - 1
    context_start = F.greatest(F.col("place") - context_radius, F.lit(0))
    candidates = materialize(
        _apply_shingle_prefilter(doc_shingles, prefixes)
        .filter(is_first | F.col("is_sought"))
        .select(
            "doc_id",
            *_DOC_KEY,
            "n_words",
            "place",
            "shingle",
            is_first.alias("is_first"),
            context_start.alias("first_near"),
            F.when(
                F.col("is_sought"), _slice_words(context_start, 2 * context_radius + 1)
            ).alias("near"),
        )
    )
    matches = _verify_candidates(
        candidates.filter("near IS NOT NULL"), prefixes, config
    )
    return _aggregate_by_document(candidates.filter("is_first"), matches, windows)


def _words() -> Column:
    lowercased = F.translate(sanitize_text(), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD), 0)


def _slice_words(place: Column, count: Column | int) -> Column:
    """Slice `count` words at document position `place` from `near`, which starts at `first_near`."""
    return F.slice("near", place - F.col("first_near") + 1, count)


def _shingle_hash(words_col: str, index: Column, config: MatchConfig) -> Column:
    """Hash the `width` words starting at `index`."""
    offsets = range(config.shingle_words)
    return F.xxhash64(
        *(F.when(F.col("width") > n, F.get(words_col, index + n)) for n in offsets)
    )


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per `item_id` and distinct sliding `window` of its words."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    return (
        benchmark.select("item_id", _words().alias("words"))
        .withColumn("start", F.explode(starts))
        .select("item_id", F.slice("words", "start", window_words).alias("window"))
        .filter(F.size("window") > 0)
        .distinct()
    )


def _window_shingles(windows: DataFrame, config: MatchConfig) -> DataFrame:
    """Explode distinct windows into shingles, with their count and the number `needed` to match."""
    num_shingles = F.col("shingles")
    min_overlap = F.ceil(
        num_shingles * F.lit(config.containment).cast("decimal(10, 9)")
    )
    return (
        windows.select("window")
        .distinct()
        .withColumn("width", F.least(F.size("window"), F.lit(config.shingle_words)))
        .withColumn("shingles", F.size("window") - F.col("width") + 1)
        .withColumn("needed", F.greatest(min_overlap.cast("int"), F.lit(1)))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), num_shingles - 1)))
        .withColumn("shingle", _shingle_hash("window", F.col("offset"), config))
    )


def _document_shingles(
    docs: DataFrame, widths: Sequence[int], config: MatchConfig
) -> DataFrame:
    """Return the `shingle` and context words (`near`) for each `width` and position (`place`).

    Every document produces at least one row, even if it has no words.
    """
    context_radius = config.window_words - 1
    chunk_start = F.col("run")
    last_position = F.greatest(F.col("n_words") - 1, F.lit(0))
    keys = (key.alias(name) for name, key in doc_keys().items())
    return (
        docs.select("doc_id", *keys, _words().alias("words"))
        .withColumn("n_words", F.size("words"))
        .withColumn(
            "run", F.explode(F.sequence(F.lit(0), last_position, F.lit(RUN_WORDS)))
        )
        .withColumn("first_near", F.greatest(chunk_start - context_radius, F.lit(0)))
        .withColumn(
            "near",
            F.slice("words", F.col("first_near") + 1, RUN_WORDS + 2 * context_radius),
        )
        .withColumn("width", F.explode(F.lit(list(widths))))
        .withColumn(
            "place",
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + RUN_WORDS - 1, last_position)
                )
            ),
        )
        .withColumn(
            "shingle",
            _shingle_hash("near", F.col("place") - F.col("first_near"), config),
        )
    )


def _apply_shingle_prefilter(
    shingles: DataFrame, target_shingles: DataFrame
) -> DataFrame:
    """Add `is_sought`, which is true for every target shingle and for a few false positives."""
    bucket = F.shiftrightunsigned("shingle", 64 - SIEVE_BITS).alias("cell")
    bit = F.expr("shiftleft(1L, int(shingle & 63))")
    bitmap = target_shingles.groupBy(bucket).agg(F.bit_or(bit).alias("bits"))
    joined = shingles.select("*", bucket).join(F.broadcast(bitmap), "cell", "left")
    return joined.withColumn("is_sought", F.col("bits").bitwiseAND(bit) != 0)


def _select_prefix_shingles(
    window_shingles: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Select each window's rarest shingles, one more than a match is allowed to miss.

    Shingles absent from the corpus count towards the prefix length but are not returned.
    """
    rarest_first = Window.partitionBy("window").orderBy("count", "shingle", "offset")
    return (
        window_shingles.join(frequencies, "shingle", "left")
        .withColumn("rarity", F.row_number().over(rarest_first))
        .filter("rarity <= shingles - needed + 1 AND count IS NOT NULL")
        .drop("rarity", "count")
    )


def _verify_candidates(
    candidates: DataFrame, prefixes: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the `span` and `window` of each verified match, once per matching prefix shingle."""
    length = F.size("window")
    start = F.col("place") - F.col("offset")
    in_bounds = (length <= F.col("n_words")) & start.between(
        0, F.col("n_words") - length
    )
    passage = F.when(in_bounds, _slice_words(start, length))

    def is_shared_shingle(position: Column) -> Column:
        return F.slice("passage", position, "width") == F.slice(
            "window", position, "width"
        )

    is_contained = F.col("passage") == F.col("window")
    if config.containment < 1:
        shared_positions = F.filter(F.sequence(F.lit(1), "shingles"), is_shared_shingle)
        is_contained = F.size(shared_positions) >= F.col("needed")
    span = F.struct(start.alias("start"), (start + length).alias("end"))
    return (
        candidates.join(broadcast_if_small(prefixes, MAX_BROADCAST_WINDOWS), "shingle")
        .filter(in_bounds)
        .withColumn("passage", passage)
        .filter(is_contained)
        .select(*_DOC_KEY, span.alias("span"), "window")
    )


def _aggregate_by_document(
    docs: DataFrame, matches: DataFrame, windows: DataFrame
) -> DataFrame:
    """Aggregate the matched spans, covered word count and item ids for each document.

    The collected sets are bounded: spans by document length, and items by benchmark size.
    """

    def accumulate_coverage(acc: Column, span: Column) -> Column:
        covered_words, prev_end = acc[0], acc[1]
        end = F.greatest(prev_end, span["end"])
        return F.array(covered_words + end - F.greatest(prev_end, span["start"]), end)

    spans = (
        matches.groupBy(_DOC_KEY)
        .agg(F.sort_array(F.collect_set("span")).alias("spans"))
        .withColumn(
            "n_hit", F.aggregate("spans", F.lit([0, 0]), accumulate_coverage)[0]
        )
    )
    items = (
        matches.join(broadcast_if_small(windows, MAX_BROADCAST_WINDOWS), "window")
        .groupBy(_DOC_KEY)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    joined = docs.join(spans, _DOC_KEY, "left").join(items, _DOC_KEY, "left")
    return joined.select(
        "doc_id",
        *_DOC_KEY,
        *(
            F.zeroifnull(name).cast("bigint").alias(name)
            for name in ("n_words", "n_hit")
        ),
        *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")),
    )
