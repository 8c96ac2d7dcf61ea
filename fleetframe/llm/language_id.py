"""Language identification based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).

Each text is represented by the mean embedding of its words' hashed byte n-grams and classified by a linear softmax
layer. The model is trained on a bounded sample. Inference uses every word of every text and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from fleetframe.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    iter_text_blocks,
    to_utf8_buffers,
)
from fleetframe.llm.documents import with_document_key
from fleetframe.llm.sharing import broadcast_worker_singleton
from fleetframe.llm.words import LETTERS, split_words

UNDETERMINED = "und"
MAX_EXAMPLES = 8000
WORDS_PER_EXAMPLE = 128
MAX_ERROR = 0.01

_NUM_BUCKETS = 1 << 19
_EMBEDDING_DIM = 16
_MAX_NGRAM_LENGTH = 4
_EPOCHS = 4
_LEARNING_RATE = 2.0
_HOLDOUT_INTERVAL = 5
_MIN_CONFIDENCE = 0.5
_LETTER_PATTERN = r"\p{L}"


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the n-grams starting at each byte of each lower-cased word, and per-word offsets."""
    data, offsets = to_utf8_buffers(pc.utf8_lower(words.cast(pa.large_string())))
    prefixed = np.insert(data, offsets[:-1], ord("<")).astype(np.uint64)
    offsets = offsets + np.arange(len(offsets))
    bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(prefixed))
    buckets = np.empty((len(prefixed), _MAX_NGRAM_LENGTH), np.int32)
    ngram = np.zeros_like(prefixed)
    for step in range(_MAX_NGRAM_LENGTH):
        ngram = ngram << 8 | np.where(
            step < bytes_left, np.roll(prefixed, -step), ord(">")
        )
        buckets[:, step] = mix64(ngram) & (_NUM_BUCKETS - 1)
    return buckets.ravel(), offsets * _MAX_NGRAM_LENGTH


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    Mean pooling and the output layer are both linear, so ``evidence`` stores the product of the embeddings and output
    weights: one row of per-bucket logits for each language, plus a final row that is 1 for buckets seen in training.
    Logits are scaled by the inverse temperature ``sharpness``, which is damped for short texts and halved at
    ``half_length`` n-grams.
    """

    languages: tuple[str, ...]
    evidence: np.ndarray
    sharpness: float = 1.0
    half_length: float = 1.0
    min_confidence: float = _MIN_CONFIDENCE
    min_familiarity: float = 0.0

    def averages(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's mean logits, n-gram count and coverage (the fraction of its n-grams seen in training)."""
        words = split_words(texts, LETTERS)
        encoded = words.strings().dictionary_encode()
        buckets, offsets = _hash_subwords(encoded.dictionary)
        word_ids = encoded.indices.to_numpy()
        # Process one row at a time so that memory does not grow with the number of languages.
        word_sums = (
            segment_sums(row.astype(float).take(buckets), offsets)
            for row in self.evidence
        )
        totals = np.column_stack(
            [segment_sums(row.take(word_ids), words.offsets) for row in word_sums]
        )
        lengths = segment_sums(np.diff(offsets).take(word_ids), words.offsets)
        means = totals / np.maximum(lengths, 1)[:, None]
        return means[:, :-1], lengths, means[:, -1]

    def probabilities(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return _softmax(
            logits * (self.sharpness * lengths / (lengths + self.half_length))[:, None]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        logits, lengths, coverage = self.averages(texts)
        probabilities = self.probabilities(logits, lengths)
        confidence = probabilities.max(axis=1)
        rejected = (confidence < self.min_confidence) | (
            coverage < self.min_familiarity
        )
        language = pa.array(self.languages).take(probabilities.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [language, confidence, rejected], ["lang_pred", "score", "rejected"]
        )


def _sample_examples(
    labelled_df: DataFrame, max_examples: int, words_per_example: int
) -> list[tuple[str, list[bytes]]]:
    """Sample distinct examples, roughly balanced by language, taking evenly spaced words from each text."""

    def sample_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = split_words(block["text"], LETTERS)
            counts = np.diff(words.offsets)
            n_samples = np.minimum(counts, words_per_example)
            row_ids = offsets_to_segment_ids(lengths_to_offsets(n_samples))
            sampled = words.strings().take(
                words.offsets[row_ids]
                + concat_ranges(0, n_samples) * counts[row_ids] // n_samples[row_ids]
            )
            word_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(n_samples), sampled.cast(pa.binary())
            )
            yield block.select(["draw", "lang"]).append_column("words", word_lists)

    text = make_valid_utf8(col("text").cast("string"))
    texts_df = labelled_df.select(
        col("lang").cast("string"), text.alias("text")
    ).filter("lang IS NOT NULL")
    # Duplicates are sampled together and yield one example, so base each sampling rate on distinct usable texts only.
    usable_df = (
        texts_df.filter(col("text").rlike(_LETTER_PATTERN))
        .select("lang", xxhash64("text"))
        .distinct()
    )
    lang_counts = usable_df.groupBy("lang").count().limit(max_examples + 1).collect()
    if len(lang_counts) > max_examples:
        raise ValueError(f"there are more languages than max_examples, {max_examples}")
    if not lang_counts:
        return []
    rates = create_map(
        *(
            lit(item)
            for lang, count in lang_counts
            for item in (lang, max_examples / len(lang_counts) / count)
        )
    )
    sampled_df = texts_df.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5).filter(
        col("draw") < rates[col("lang")]
    )
    examples_df = sampled_df.filter(col("text").rlike(_LETTER_PATTERN)).mapInArrow(
        sample_words, "draw double, lang string, words array<binary>"
    )
    sample_table = (
        examples_df.distinct().orderBy("draw", "lang").limit(max_examples).toArrow()
    )
    return list(
        zip(
            sample_table["lang"].to_pylist(),
            sample_table["words"].to_pylist(),
            strict=True,
        )
    )


def _random_word_slice(n_words: int, rng: np.random.Generator) -> slice:
    """Return a random word span of log-uniform length, so that training and calibration also cover short texts."""
    length = min(int((n_words + 1) ** rng.random()), n_words)
    start = rng.integers(n_words - length + 1)
    return slice(start, start + length)


def _fit_sgd(
    examples: list[list[bytes]],
    labels: np.ndarray,
    n_languages: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Minimise cross-entropy with per-example stochastic gradient descent and return the ``evidence`` matrix."""
    features = [_hash_subwords(pa.array(words, pa.binary())) for words in examples]
    # Zero-initialise the embeddings so that unseen buckets stay neutral.
    embeddings = np.zeros((_NUM_BUCKETS, _EMBEDDING_DIM), np.float32)
    output_weights = rng.standard_normal((_EMBEDDING_DIM, n_languages), np.float32)
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(_EPOCHS)])
    for index, lr in zip(
        order,
        np.linspace(_LEARNING_RATE, 0, len(order), endpoint=False).tolist(),
        strict=True,
    ):
        buckets, offsets = features[index]
        span = _random_word_slice(len(offsets) - 1, rng)
        rows, counts = np.unique(
            buckets[offsets[span.start] : offsets[span.stop]], return_counts=True
        )
        frequencies = counts / counts.sum()
        hidden = frequencies @ embeddings[rows]
        grad_logits = _softmax(hidden @ output_weights)
        grad_logits[labels[index]] -= 1
        embeddings[rows] -= lr * np.outer(frequencies, output_weights @ grad_logits)
        # Scale down the step: each example updates the whole output layer but only a few embeddings.
        output_weights -= lr / len(rows) * np.outer(hidden, grad_logits)
    is_seen = np.zeros((_NUM_BUCKETS, 1), np.float32)
    for buckets, _ in features:
        is_seen[buckets] = 1
    return np.hstack([embeddings @ output_weights, is_seen]).T.copy()


def _calibrate(
    model: LanguageModel,
    examples: list[list[bytes]],
    labels: np.ndarray,
    max_error: float,
    rng: np.random.Generator,
) -> LanguageModel:
    """Fit the temperature and rejection thresholds on held-out examples."""

    def score_examples(
        word_lists: list[list[bytes]],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return model.averages(pa.array([b" ".join(words) for words in word_lists]))

    logits, lengths, _ = score_examples(
        examples + [words[_random_word_slice(len(words), rng)] for words in examples]
    )
    # Platt's smoothed targets keep the temperature finite when no example is misclassified.
    targets = np.eye(len(model.languages))[np.tile(labels, 2)] + 1 / (
        len(logits) * len(model.languages)
    )
    grid = product(np.geomspace(0.25, 32, 22), np.geomspace(1, 1024, 11))
    model = max(
        (
            replace(model, sharpness=sharpness, half_length=half_length)
            for sharpness, half_length in grid
        ),
        key=lambda candidate: (
            targets * np.log(candidate.probabilities(logits, lengths) + 1e-300)
        ).sum(),
    )

    logits, lengths, coverage = score_examples(examples)
    probabilities = model.probabilities(logits, lengths)
    confidence = probabilities.max(axis=1)
    confidence_order = np.argsort(-confidence, kind="stable")
    errors = np.cumsum((probabilities.argmax(axis=1) != labels)[confidence_order])
    n_accepted = (
        np.flatnonzero(errors <= max_error * np.arange(1, len(errors) + 1)).max(
            initial=-1
        )
        + 1
    )
    threshold = (
        confidence[confidence_order[n_accepted]] if n_accepted < len(errors) else 0
    )
    # Cap the threshold so that label noise cannot reject texts whose calibrated error is within max_error.
    min_confidence = max(min(threshold, 1 - max_error), _MIN_CONFIDENCE)
    return replace(
        model,
        min_confidence=min_confidence,
        min_familiarity=np.quantile(coverage, max_error) / 2,
    )


def train_language_model(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    words_per_example: int = WORDS_PER_EXAMPLE,
    max_error: float = MAX_ERROR,
    seed: int = 0,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using at most ``max_examples`` rows and ``words_per_example`` words per row.

    Rows are sampled by text hash, so the result is independent of row order and ids. Rows with no label or no letters
    are skipped. A fifth of each language's examples is held out to calibrate the scores and find the confidence
    threshold above which the error rate is at most ``max_error``. Returns an empty model if there are no examples.
    """
    sample = sorted(
        _sample_examples(labelled_df, max_examples, words_per_example),
        key=lambda example: example[0],
    )
    languages = tuple(dict.fromkeys(lang for lang, _ in sample))
    if not languages:
        return LanguageModel((), np.zeros((1, 0)))
    labels = np.array([languages.index(lang) for lang, _ in sample])
    rng = np.random.default_rng(seed)
    is_holdout = concat_ranges(1, np.bincount(labels)) % _HOLDOUT_INTERVAL == 0

    def select_split(mask: np.ndarray) -> tuple[list[list[bytes]], np.ndarray]:
        return [sample[index][1] for index in np.flatnonzero(mask)], labels[mask]

    model = LanguageModel(
        languages, _fit_sgd(*select_split(~is_holdout), len(languages), rng)
    )
    return (
        _calibrate(model, *select_split(is_holdout), max_error, rng)
        if is_holdout.any()
        else model
    )


def _undetermined_prediction(rejected: bool) -> Column:
    return struct(
        lit(UNDETERMINED).alias("lang_pred"),
        lit(0.0).alias("score"),
        lit(rejected).alias("rejected"),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its calibrated probability ``score``, ``rejected`` and ``row`` per input row.

    Predictions depend only on the text, and ties resolve to the language that sorts first. A text is rejected if its
    score or n-gram coverage is too low, as with an unknown script. Null texts and texts without letters are labelled
    ``und`` with score 0 and rejected. An empty model labels all other texts ``und`` too, but does not reject them.
    """
    get_model = broadcast_worker_singleton(docs.sparkSession, lambda: model)

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [get_model().predict(block["text"]) for block in blocks]
        )

    model_prediction = (
        predict(make_valid_utf8("text"))
        if model.languages
        else _undetermined_prediction(rejected=False)
    )
    prediction = when(col("text").rlike(_LETTER_PATTERN), model_prediction).otherwise(
        _undetermined_prediction(rejected=True)
    )
    return (
        with_document_key(docs)
        .withColumn("verdict", prediction)
        .select("doc_id", "verdict.*", "row")
    )


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the rows of ``docs`` that the model rejects and return the rest unchanged."""
    return identify_languages(docs, model).filter("NOT rejected").select("row.*")
