"""Detect benchmark contamination in documents with a prefix-filtered set join.

A *window* of a benchmark item is a set of word shingles, each at a known offset. A document can contain the window
only if it contains every shingle, so a one-shingle prefix suffices as the join key (Chaudhuri et al., "A Primitive
Operator for Similarity Joins in Data Cleaning", 2006); the rarest in the corpus is used. Its offset then determines
the candidate position (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008), which is
verified by an exact word comparison.

The corpus is scanned twice: once to count shingles and once to find candidates. A size-bounded Bloom filter drops
almost all corpus shingles before they are shuffled.
"""

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    translate,
)

from fleetframe.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    iter_text_blocks,
)
from fleetframe.llm.documents import KEY_TYPE, with_document_key
from fleetframe.llm.joins import broadcast_if_small, materialise_compactly, salted_join
from fleetframe.llm.sharing import broadcast_worker_singleton
from fleetframe.llm.words import Words, hash_shingles, split_words
from fleetframe.sources.scratch import materialise

WINDOW_WORDS = 10
SHINGLE_WORDS = 4
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_FILTER_CELLS_AT_LEAST, _FILTER_CELLS_AT_MOST = 1 << 15, 1 << 22  # 8 bytes per cell


class _ShingleFilter(NamedTuple):
    """A blocked Bloom filter that sets three bits in one cell per shingle, plus the shingle widths it contains."""

    cells: np.ndarray
    widths: list[int]

    @classmethod
    def shared(cls, shingles: DataFrame) -> Callable[[], "_ShingleFilter"]:
        """Build and broadcast a filter from ``shingle`` and ``width``. Collects at most one row per cell."""
        count, widths = shingles.agg(F.count("*"), collect_set("width")).first()
        cells = np.zeros(
            np.clip(
                1 << count.bit_length(), _FILTER_CELLS_AT_LEAST, _FILTER_CELLS_AT_MOST
            ),
            np.int64,
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(shingle, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
        masks = (
            shingles.groupBy(expr(f"shingle & {len(cells) - 1}"))
            .agg(expr(f"bit_or({mask_sql})"))
            .toArrow()
        )
        cells[masks[0].to_numpy()] = masks[1].to_numpy()
        return broadcast_worker_singleton(
            shingles.sparkSession, lambda: cls(cells.view(np.uint64), widths)
        )

    def passing(
        self, words: Words
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each width with the hashes, text indices and word positions of the shingles that pass the filter."""
        word_hashes = words.hashes()
        for width in self.widths:
            shingles, offsets = hash_shingles(word_hashes, words.offsets, width)
            cells = self.cells.take((shingles & (len(self.cells) - 1)).view(np.int64))
            hits = np.flatnonzero(cells >> (shingles >> 58) & 1)
            for shift in (46, 52):
                hits = hits[cells[hits] >> (shingles[hits] >> shift & 63) & 1 == 1]
            text_indices = np.searchsorted(offsets, hits, side="right") - 1
            yield width, shingles[hits].view(np.int64), text_indices, hits - offsets[
                text_indices
            ]


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct windows of each benchmark item as space-separated words."""
    lowercased = translate(
        col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase
    )
    items = benchmark.select(
        "item_id", regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words")
    )
    window_start = explode(
        sequence(lit(1), greatest(array_size("words") - window_words + 1, lit(1)))
    )
    with_starts = items.filter(array_size("words") > 0).withColumn(
        "first", window_start
    )
    window = array_join(F.slice("words", "first", window_words), " ")
    return with_starts.select("item_id", window.alias("window")).distinct()


def _build_window_shingles(item_windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per distinct ``window`` and ``shingle`` position, with ``length``, ``width`` and ``offset``."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = split_words(block["text"])
            word_hashes = words.hashes()
            lengths = np.diff(words.offsets)
            widths = np.minimum(lengths, shingle_words)
            for width in np.unique(widths):
                shingles, offsets = hash_shingles(word_hashes, words.offsets, width)
                row_ids = offsets_to_segment_ids(offsets)
                window_cols = {
                    "window": block["text"].take(row_ids),
                    "length": lengths[row_ids],
                    "width": widths[row_ids],
                }
                shingle_cols = {
                    "shingle": shingles.view(np.int64),
                    "offset": concat_ranges(0, np.diff(offsets)),
                }
                yield pa.record_batch(window_cols | shingle_cols).filter(
                    widths[row_ids] == width
                )

    distinct_windows = item_windows.selectExpr("window AS text").distinct()
    return distinct_windows.mapInArrow(
        extract_shingles,
        "window string, length long, width long, shingle long, offset long",
    )


def _select_rarest_shingles(
    window_shingles: DataFrame, documents: DataFrame
) -> DataFrame:
    """Select the least frequent shingle of each window whose shingles all occur in the corpus."""
    get_filter = _ShingleFilter.shared(window_shingles)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            for _, shingles, _, _ in get_filter().passing(split_words(block["text"])):
                yield pa.record_batch(
                    list(np.unique(shingles, return_counts=True)),
                    names=["shingle", "uses"],
                )

    partial_counts = documents.select("text").mapInArrow(
        count_shingles, "shingle long, uses long"
    )
    zero_counts = window_shingles.selectExpr("shingle", "0L AS uses")
    frequencies = (
        partial_counts.union(zero_counts)
        .groupBy("shingle")
        .agg(F.sum("uses").alias("uses"))
    )
    by_window = salted_join(window_shingles, frequencies, "shingle", "window").groupBy(
        "window", "length", "width"
    )
    rarest = by_window.agg(
        F.min(struct("uses", "shingle", "offset")).alias("rarest")
    ).filter("rarest.uses > 0")
    return rarest.select("window", "length", "width", "rarest.shingle", "rarest.offset")


def _find_candidate_positions(
    documents: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Return one row with ``key`` and ``n_words`` per document, plus one row per candidate prefix match.

    Candidate rows also have the ``shingle``, its ``position``, and a ``context`` covering any window that contains it.
    """
    get_filter = _ShingleFilter.shared(prefixes)
    match_types = {
        "shingle": pa.int64(),
        "position": pa.int64(),
        "context_start": pa.int64(),
        "context": pa.string(),
    }

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = split_words(block["text"])
            word_counts = np.diff(words.offsets)
            tokens = words.strings().cast(pa.binary())
            null_cols = {
                name: pa.nulls(len(block), data_type)
                for name, data_type in match_types.items()
            }
            yield pa.record_batch(
                {"key": block["key"], "n_words": word_counts, **null_cols}
            )
            for width, shingles, text_indices, positions in get_filter().passing(words):
                starts = np.maximum(positions + width - window_words, 0)
                lengths = (
                    np.minimum(positions + window_words, word_counts[text_indices])
                    - starts
                )
                context_words = tokens.take(
                    concat_ranges(words.offsets[text_indices] + starts, lengths)
                )
                context = pc.binary_join(
                    pa.ListArray.from_arrays(
                        lengths_to_offsets(lengths), context_words
                    ),
                    b" ",
                ).view(pa.string())
                match_cols = dict(
                    zip(
                        match_types, (shingles, positions, starts, context), strict=True
                    )
                )
                yield pa.record_batch(
                    {
                        "key": block["key"].take(text_indices),
                        "n_words": word_counts[text_indices],
                        **match_cols,
                    }
                )

    schema = f"key {KEY_TYPE}, n_words long, shingle long, position long, context_start long, context string"
    return documents.select("key", "text").mapInArrow(find_candidates, schema)


def _verify_candidates(candidates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``key``, ``window``, ``start`` and ``end`` for every exact window match."""
    joined = salted_join(
        candidates.filter("shingle IS NOT NULL"), prefixes, "shingle", "key"
    )
    with_bounds = joined.withColumn("start", expr("position - offset")).withColumn(
        "end", expr("start + length")
    )
    span_text_sql = "array_join(slice(split(context, ' '), int(start - context_start + 1), int(length)), ' ')"
    matches = with_bounds.filter(
        f"IF(start >= context_start AND end <= n_words, {span_text_sql} = window, false)"
    )
    return matches.select("key", "window", "start", "end")


def _find_window_occurrences(
    documents: DataFrame, benchmark: DataFrame, window_words: int, shingle_words: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row word counts (``key``, ``n_words``), window occurrences, and the windows of each item."""
    item_windows = materialise_compactly(
        _build_item_windows(benchmark, window_words), "item-windows"
    )
    window_shingles = materialise_compactly(
        _build_window_shingles(item_windows, shingle_words), "window-shingles"
    )
    prefixes = materialise_compactly(
        _select_rarest_shingles(window_shingles, documents), "prefixes"
    )
    candidates = materialise(
        _find_candidate_positions(documents, prefixes, window_words), "probes"
    )
    occurrences = materialise(_verify_candidates(candidates, prefixes), "occurrences")
    return (
        candidates.filter("shingle IS NULL").select("key", "n_words"),
        occurrences,
        item_windows,
    )


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge matches into maximal ``spans`` totalling ``n_hit`` words. Each window partition holds one document."""
    window_spec = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    longest = (
        occurrences.groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("reached", prev_max_end)
    )
    with_span_ids = longest.withColumn(
        "span", count_if(col("start") > col("reached")).over(window_spec)
    )
    spans = with_span_ids.groupBy("key", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("key").agg(
        expr("sum(end - start) AS n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Find passages that match ``window_words`` consecutive words of a benchmark item, or all of a shorter item.

    ``benchmark`` has ``item_id`` and ``text``. Text is tokenised with ``WORD_PATTERN`` after lower-casing A-Z.
    Returns one row per input row with ``doc_id``, ``n_words``, ``n_hit`` (the number of matched words), their
    ``spans`` (zero-based, half-open ``[start, end)`` word ranges) and the sorted ``item_ids`` that matched.

    Null and empty texts have no words, in either input. Benchmark rows with the same id, including null, form one
    item. Duplicate documents each get the same result. ``shingle_words`` affects only performance.
    """
    word_counts, occurrences, item_windows = _find_window_occurrences(
        with_document_key(docs), benchmark, window_words, shingle_words
    )
    with_items = salted_join(
        occurrences.select("key", "window"), item_windows, "window", "key"
    )
    items = with_items.groupBy("key").agg(
        sort_array(collect_set(struct("item_id"))).item_id.alias("item_ids")
    )
    return word_counts.join(
        _merge_spans(occurrences).join(items, "key"), "key", "left"
    ).select(
        "key.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` would flag, and return the rest unchanged."""
    documents = with_document_key(docs)
    _, occurrences, _ = _find_window_occurrences(
        documents, benchmark, window_words, shingle_words
    )
    contaminated_keys = broadcast_if_small(
        occurrences.select("key").distinct(), "contaminated"
    )
    return documents.join(contaminated_keys, "key", "left_anti").select("row.*")
