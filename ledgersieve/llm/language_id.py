"""Word- and document-level language identification with support for code-switched text."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    get,
    isnotnull,
    length,
    lit,
    row_number,
    xxhash64,
)

from ledgersieve.llm.crf import NUM_FEATURES, Crf, WordBatch
from ledgersieve.llm.documents import ensure_parallelism, select_texts
from ledgersieve.llm.tasks import (
    Batches,
    iter_groups,
    map_batches,
    map_groups,
    lengths_to_offsets,
    ragged_indices,
    run_bounds,
    split_batches,
)
from ledgersieve.sources.storage import ScratchSpace

UNDETERMINED = "und"

_MAX_LANGUAGES = 256
_MAX_SCORE_CELLS = 4 << 20
_SHARDS, _SHARD_DOCUMENTS = 8, 64
_STEP_DOCUMENTS = 8
_LEAST_STEPS = 16
_LEARNING_RATE = 0.15
_SNIPPET_WORDS, _TRAINING_CHAIN_WORDS = 16, 48
_MIN_LEXICON_COUNT = 3


def train_language_model(
    documents: DataFrame,
    documents_per_language: int = 400,
    lexicon_words: int = 20_000,
    rounds: int = 2,
) -> Crf:
    """Fit a conditional random field to the ``text`` and ``lang`` columns of a bounded sample.

    Samples up to ``documents_per_language`` whole documents per language by hash. Documents with a null
    language or no letters are excluded; if none remain, the model has no languages. The lexicon contains
    the sample's ``lexicon_words`` most frequent (word, language) pairs.

    Labels are per document, so snippets from different documents are spliced into code-switched sequences.
    In each of the ``rounds``, every shard runs AdaGrad and Spark averages the weight updates
    (McDonald, Hall and Mann, 2010).
    """
    spark = documents.sparkSession
    labelled = select_texts(documents, "lang").filter(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has over {_MAX_LANGUAGES} values")
    languages = sorted(doc_counts)
    weights = np.zeros((len(languages), NUM_FEATURES + len(languages)), np.float32)
    if not languages:
        return Crf(
            languages, weights, np.empty(0, np.int64), np.empty((0, 0), np.uint8)
        )

    num_shards = min(
        _SHARDS,
        -(
            -sum(min(count, documents_per_language) for count in doc_counts.values())
            // _SHARD_DOCUMENTS
        ),
    )
    with ScratchSpace(spark, "language-model") as scratch:
        sample = scratch.stage(
            _sample_per_language(
                labelled, doc_counts, documents_per_language, num_shards
            ),
            "sample",
        )
        model = Crf(
            languages, weights, *_build_lexicon(sample, len(languages), lexicon_words)
        )
        for round_index in range(rounds):
            train = partial(
                _train_shard,
                start=spark.sparkContext.broadcast(model),
                seed=round_index,
            )
            deltas = map_groups(
                sample, "shard", train, "cell long, change double", order=["doc_id"]
            )
            delta_sums = deltas.groupBy("cell").sum("change").toArrow()
            model = replace(model, weights=model.weights.copy())
            model.weights.flat[delta_sums[0].to_numpy()] += (
                delta_sums[1].to_numpy() / num_shards
            )
    return model


def identify_languages(documents: DataFrame, model: Crf) -> DataFrame:
    """Predict the language of each word with the forward-backward algorithm. The model uses only ``text``.

    Returns ``doc_id``; ``lang_pred``, the language with the highest expected fraction of words, with ties
    broken alphabetically; that fraction as ``score``; and ``spans``, the character ranges of consecutive
    words in the same language. If the text is null or has no letters, or the model has no languages, the result
    is ``und`` with a score of 0 and no spans. See :mod:`ledgersieve.llm.documents` for other edge cases.
    """
    texts = select_texts(documents)
    span_type = "array<struct<start: long, end: long, lang: string>>"
    if not model.languages:
        default_exprs = [
            f"'{UNDETERMINED}' AS lang_pred",
            "0D AS score",
            f"CAST(array() AS {span_type}) AS spans",
        ]
        return texts.selectExpr("doc_id", *default_exprs)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = f"doc_id long, lang_pred string, score double, spans {span_type}"
    return map_batches(
        ensure_parallelism(texts),
        partial(_predict_batches, shared=broadcast_model),
        schema,
    )


def _predict_batches(batches: Batches, shared: Broadcast) -> Iterator[Sequence]:
    model = shared.value
    languages = pa.array([*model.languages, UNDETERMINED])
    for batch in split_batches(
        batches, _MAX_SCORE_CELLS // max(4, len(model.languages))
    ):
        words = WordBatch(batch["text"].to_pylist())
        marginals, doc_indices = model.marginals(words), ragged_indices(words.counts)[0]
        scores = np.array(
            [np.bincount(doc_indices, probs, len(batch)) for probs in marginals.T]
        ) / np.maximum(words.counts, 1)
        predictions = np.where(
            words.counts > 0, scores.argmax(axis=0), len(model.languages)
        )

        labels = marginals.argmax(axis=1)
        bounds = np.unique(run_bounds(doc_indices * len(languages) + labels))
        first, last = bounds[:-1], bounds[1:] - 1
        fields = [
            words.starts[first],
            words.starts[last] + words.lengths[last],
            languages.take(labels[first]),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        spans = pa.ListArray.from_arrays(
            np.searchsorted(first, lengths_to_offsets(words.counts)), spans
        )
        yield batch["doc_id"], languages.take(predictions), scores.max(axis=0).clip(
            0, 1
        ), spans


def _sample_per_language(
    labelled: DataFrame, doc_counts: dict[str, int], per_language: int, num_shards: int
) -> DataFrame:
    """Sample the lowest-hash documents per language, prefiltering to about twice the sample size before ranking."""
    languages = sorted(doc_counts)
    label = array_position(lit(languages), col("lang")).cast("int") - 1
    rate = get(
        lit([(2 * per_language + 20) / doc_counts[language] for language in languages]),
        label,
    )
    uniform_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    rank = row_number().over(Window.partitionBy("lang").orderBy(uniform_hash, "doc_id"))
    ranked = labelled.filter(uniform_hash <= rate).select(
        "doc_id", "text", label.alias("label"), rank.alias("rank")
    )
    return ranked.filter(col("rank") <= per_language).withColumn(
        "shard", col("rank") % num_shards
    )


def _build_lexicon(
    sample: DataFrame, num_languages: int, max_entries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the most frequent words and their per-language counts, bucketed by bit length."""

    def extract_words(batches: Batches) -> Iterator[Sequence]:
        for batch in split_batches(batches, 1 << 20):
            words = WordBatch(batch["text"].to_pylist())
            yield np.repeat(batch["label"].to_numpy(), words.counts), words.hashes[
                words.kinds
            ]

    counts = (
        map_batches(sample, extract_words, "label int, word long")
        .groupBy("label", "word")
        .count()
    )
    frequent = counts.filter(col("count") >= _MIN_LEXICON_COUNT).orderBy(
        desc("count"), "word", "label"
    )
    entries = (
        frequent.limit(max_entries)
        .select("word", "label", length(F.bin("count")))
        .toArrow()
    )
    lexicon, word_indices = np.unique(entries[0].to_numpy(), return_inverse=True)
    count_buckets = np.zeros((len(lexicon), num_languages), np.uint8)
    count_buckets[word_indices, entries[1].to_numpy()] = entries[2].to_numpy()
    return lexicon, count_buckets


def _train_shard(
    rows: pa.RecordBatch, start: Broadcast, seed: int
) -> Iterator[Sequence]:
    for shard in iter_groups(rows, "shard"):
        model = replace(start.value, weights=start.value.weights.copy())
        rng = np.random.default_rng([seed, shard["shard"][0].as_py()])
        squared_grad_sum = np.ones_like(model.weights)
        steps_per_epoch = -(-len(shard) // _STEP_DOCUMENTS)
        for _ in range(-(-_LEAST_STEPS // steps_per_epoch)):
            for batch_indices in np.array_split(
                rng.permutation(len(shard)), steps_per_epoch
            ):
                words = WordBatch(shard["text"].take(batch_indices).to_pylist())
                labels = np.repeat(
                    shard["label"].to_numpy()[batch_indices], words.counts
                )
                word_order, chain_lengths = _shuffle_snippets(len(labels), rng)
                gradient = model.gradient(
                    words, words.kinds[word_order], labels[word_order], chain_lengths
                )
                squared_grad_sum += gradient**2
                model.weights += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        delta = (model.weights - start.value.weights).ravel()
        yield np.flatnonzero(delta), delta[delta != 0].astype(float)


def _shuffle_snippets(
    words: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return a word permutation that shuffles random-length snippets, and the training chain lengths."""
    snippet_ids = np.cumsum(rng.random(words) < 1 / _SNIPPET_WORDS)
    order = np.argsort(rng.permutation(words + 1)[snippet_ids], kind="stable")
    return order, np.diff([*range(0, words, _TRAINING_CHAIN_WORDS), words])
