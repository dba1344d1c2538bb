"""A small convolutional text classifier in NumPy.

A word vector has two parts, both looked up by hashes of the word and of its first few bytes, so that
an unseen inflection shares the features of its stem:

- a fixed part, which measures how strongly each of these hashes indicates the positive class in the
  training texts. With few examples, max pooling alone would memorize a rare word of each text;
- a learned part, the sum of rows of a hashed embedding table.

Filters of several widths slide over the words, each keeps its top activations over the whole text
(k-max pooling), and a logistic layer gives the score. A filter's bias depends on the text's length, since a
long text has high activations by chance. Everything but the fixed part is trained by backpropagation.
"""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm import arrays
from barloom.llm.arrays import Ragged
from barloom.llm.documents import BYTES_PER_CALL

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4
POOLING_TOP_K = 3
STEM_BYTES = (4, 5, 6, 7, 8)
TABLE_ROWS = 1 << 18
LEARNED_DIMENSIONS = 6

_NUM_WORD_FEATURES = 1 + len(STEM_BYTES)
# The features with learned embeddings: the whole word and its five-byte prefix.
_EMBEDDED_FEATURES = [0, 2]
_MAX_WINDOW_WIDTH = max(*FILTER_WIDTHS, POOLING_TOP_K)
_TEXTS_PER_STEP = 32
_WORDS_PER_PAGE = 300
_LEARNING_RATE = 0.02
_TABLE_RATE = 0.05
_DECAY = 1e-4
# Freeze the embedding table after this many epochs, before it can memorize the examples.
_TABLE_PASSES = 2
# Prior log odds that a given hash is a marker of the positive class.
_MARKER_LOG_ODDS = -3.5
# A marker occurs in negative texts at this fraction of the rate of a neutral word.
_MARKER_LEAK = 0.2
# Smoothing pseudocounts for short texts: one for a text's size, one for its words' mean positive share.
_EXTRA_WORDS, _USUAL_WORDS = 20, 5
# Non-ASCII quotation marks, dashes and similar characters to trim from words.
_UNICODE_PUNCTUATION = "¡«»¿–—‘’‚“”„… "


def extract_word_features(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's word ids and, for each id, the hashes of the word and its stems.

    Words are lowercased runs of letters, digits and non-ASCII characters.
    """
    data, offsets = arrays.from_strings(texts)
    byte_map = bytes(
        byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
    ).lower()
    normalized = np.frombuffer(data.tobytes().translate(byte_map), np.uint8)
    words, word_offsets = arrays.split_words(
        arrays.to_binary(normalized, offsets).view(pa.string())
    )
    vocab = pc.utf8_trim(pc.utf8_lower(words.dictionary), _UNICODE_PUNCTUATION)
    vocab_bytes = arrays.from_strings(vocab)
    prefixes = arrays.sliding_integers(vocab_bytes.values, "<u8")[
        vocab_bytes.offsets[:-1]
    ]
    unused_bits = (
        64 - 8 * np.minimum(vocab_bytes.lengths[:, None], STEM_BYTES)
    ).astype(np.uint64)
    stems = arrays.splitmix64(
        (prefixes[:, None] << unused_bits) ^ arrays.splitmix64(np.array(STEM_BYTES))
    )
    return Ragged(words.indices.to_numpy(), word_offsets), np.column_stack(
        [arrays.hash_strings(vocab), stems]
    )


class ConvNet:
    """A binary text classifier trained on ``texts`` and their boolean ``labels``.

    ``base_rate`` is the fraction of positives among the texts to be scored, which may differ from the
    training set's. Unless both classes have examples, every text gets that rate as its score.
    """

    def __init__(
        self,
        texts: pa.ChunkedArray,
        labels: np.ndarray,
        base_rate: float,
        steps: int = 400,
        seed: int = 0,
    ):
        rng = np.random.default_rng(seed)
        widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
        self._taps = (np.arange(_MAX_WINDOW_WIDTH)[:, None] < widths)[:, :, None]
        filters = rng.normal(
            0,
            0.1,
            (_MAX_WINDOW_WIDTH, len(widths), _NUM_WORD_FEATURES + LEARNED_DIMENSIONS),
        )
        filters[0, :, :_NUM_WORD_FEATURES] += 0.2
        self._weights = {
            "filters": (filters * self._taps).astype(np.float32),
            "filter_bias": np.zeros(len(widths), np.float32),
            "length_bias": np.zeros(len(widths), np.float32),
            "output": np.zeros((len(widths), POOLING_TOP_K), np.float32),
            "output_bias": np.zeros(1, np.float32),
        }
        self._table = np.zeros((TABLE_ROWS, LEARNED_DIMENSIONS), np.float32)
        self._markers = pd.Index(np.empty(0, np.uint64))
        self._evidence = np.zeros(1, np.float32)
        self._longest_example = 0
        self._left_out: dict[int, float] = {}
        if labels.any() and not labels.all():
            self._train(texts, labels, steps, rng)
            self._weights["output_bias"] -= _logit(labels.mean())
        self._weights["output_bias"] += _logit(base_rate)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is positive."""
        words, word_hashes = extract_word_features(texts)
        evidence = self._evidence[
            self._markers.get_indexer(word_hashes.ravel())
        ].reshape(word_hashes.shape)
        return self._forward(np.hstack([evidence, self._embed(word_hashes)]), words)

    def as_if_unseen(self, texts: pa.Array, scores: np.ndarray) -> np.ndarray:
        """Return ``scores`` with each training text's score replaced by its approximate leave-one-out score.

        A training text's rare words leak its label, so its raw score is more confident than an unseen text's would be.
        """
        hashes = arrays.hash_strings(texts.fill_null("")).tolist()
        return np.fromiter(map(self._left_out.get, hashes, scores), float, len(scores))

    def _forward(self, vectors: np.ndarray, words: Ragged) -> np.ndarray:
        _, activations, bounds = self._convolve(vectors, words)
        pooled = [
            np.partition(activations[:, start:stop], -POOLING_TOP_K)[:, -POOLING_TOP_K:]
            for start, stop in pairwise(bounds)
        ]
        return self._classify(np.sort(pooled), words)[1]

    def _embed(self, word_hashes: np.ndarray) -> np.ndarray:
        return sum(
            self._table.take(rows, axis=0) for rows in _table_rows(word_hashes).T
        )

    def _convolve(
        self, vectors: np.ndarray, words: Ragged
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word ids with padding (-1) between texts, each filter's activations, and each text's bounds."""
        bounds = words.offsets + np.arange(len(words.offsets)) * _MAX_WINDOW_WIDTH
        padded_ids = np.full(bounds[-1] + _MAX_WINDOW_WIDTH, -1)
        padded_ids[arrays.concat_ranges(bounds[:-1], words.lengths)] = words.values
        inputs = _append_padding_row(vectors).take(padded_ids, axis=0)
        activations = self._weights["filters"][0] @ inputs[:-_MAX_WINDOW_WIDTH].T
        for tap in range(1, _MAX_WINDOW_WIDTH):
            activations += (
                self._weights["filters"][tap] @ inputs[tap : tap - _MAX_WINDOW_WIDTH].T
            )
        activations[:, np.flatnonzero(padded_ids[:-_MAX_WINDOW_WIDTH] < 0)] = -np.inf
        return padded_ids, activations, bounds

    def _log_length(self, words: Ragged) -> np.ndarray:
        """Return the length-bias feature, capped at the longest training example to avoid extrapolation."""
        return np.log1p(
            np.minimum(words.lengths, self._longest_example) / _WORDS_PER_PAGE
        )

    def _classify(
        self, pooled: np.ndarray, words: Ragged
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each text's ReLU features and score from its pooled activations."""
        bias = self._weights["filter_bias"] + np.outer(
            self._log_length(words), self._weights["length_bias"]
        )
        features = np.maximum(pooled + bias[:, :, None], 0)
        logits = (features * self._weights["output"]).sum(
            axis=(1, 2), dtype=float
        ) + self._weights["output_bias"]
        return features, _sigmoid(logits)

    def _train(
        self,
        texts: pa.ChunkedArray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Train the filters and output layer with Adam, and the embedding table with sparse SGD updates."""
        examples, word_hashes = _vocabulary(texts)
        self._longest_example = examples.lengths.max()
        log_ratios = _marker_log_likelihood_ratios(examples, labels)
        log_odds = self._find_markers(examples, word_hashes, log_ratios)

        def build_inputs(
            indices: np.ndarray, leave_one_out: bool = False
        ) -> tuple[np.ndarray, Ragged, np.ndarray]:
            """Return a batch's word vectors, its words as indices into them, and each vector's feature hashes.

            With ``leave_one_out``, also zero the learned embedding of any hash that occurs in no other text.
            """
            batch = examples.take(indices)
            pair_ids, pair_keys = pd.factorize(
                batch.owners * len(word_hashes) + batch.values
            )
            text_ids, word_ids = np.divmod(pair_keys, len(word_hashes))
            odds = log_odds[word_ids] - log_ratios[indices[text_ids], None]
            embeddings = self._table.take(_table_rows(word_hashes[word_ids]).T, axis=0)
            if leave_one_out:
                embeddings[
                    np.isclose(odds[:, _EMBEDDED_FEATURES].T, _MARKER_LOG_ODDS)
                ] = 0
            return (
                np.hstack([_evidence(odds), sum(embeddings)]),
                Ragged(pair_ids, batch.offsets),
                word_hashes[word_ids],
            )

        self._weights["output"] += 0.3
        self._weights["output_bias"] += _logit(labels.mean())
        moments = {
            name: np.zeros((2, *weights.shape))
            for name, weights in self._weights.items()
        }
        num_samples = steps * _TEXTS_PER_STEP
        order = np.concatenate(
            [
                rng.permutation(len(labels))
                for _ in range(-(-num_samples // len(labels)))
            ]
        )
        for step, indices in enumerate(order[:num_samples].reshape(steps, -1), 1):
            vectors, words, batch_hashes = build_inputs(indices)
            grads, pooled_ids, word_grads = self._gradients(
                vectors, words, labels[indices].astype(int)
            )
            for name, (mean, mean_square) in moments.items():
                grad = grads[name] / len(indices) + _DECAY * self._weights[name]
                mean += 0.1 * (grad - mean)
                mean_square += 0.001 * (grad**2 - mean_square)
                update = (
                    mean
                    / (1 - 0.9**step)
                    / (np.sqrt(mean_square / (1 - 0.999**step)) + 1e-4)
                )
                self._weights[name] -= (
                    _LEARNING_RATE * min(1, 2 * (1 - step / steps)) * update
                )
            if step * _TEXTS_PER_STEP <= _TABLE_PASSES * len(labels):
                rows = _table_rows(batch_hashes[pooled_ids])
                np.subtract.at(
                    self._table,
                    rows,
                    _TABLE_RATE * word_grads[:, None, _NUM_WORD_FEATURES:],
                )
        for start in range(0, len(labels), _TEXTS_PER_STEP):
            hashes = arrays.hash_strings(
                texts.slice(start, _TEXTS_PER_STEP).fill_null("")
            ).tolist()
            vectors, words, _ = build_inputs(
                start + np.arange(len(hashes)), leave_one_out=True
            )
            self._left_out.update(zip(hashes, self._forward(vectors, words).tolist()))

    def _gradients(
        self, vectors: np.ndarray, words: Ragged, targets: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Return the summed log loss's weight gradients, and the ids and gradients of the words in pooled windows."""
        padded_ids, activations, bounds = self._convolve(vectors, words)
        top_k = range(-POOLING_TOP_K, 0)
        spans = pairwise(bounds)
        top_pos = np.array(
            [
                start + activations[:, start:stop].argpartition(top_k)[:, top_k]
                for start, stop in spans
            ]
        )
        features, scores = self._classify(
            activations[np.arange(len(activations))[:, None], top_pos], words
        )
        errors = scores - targets
        pool_grads = errors[:, None, None] * self._weights["output"] * (features > 0)
        pooled_ids = padded_ids[
            top_pos + np.arange(_MAX_WINDOW_WIDTH)[:, None, None, None]
        ]
        grads = {
            "filters": np.einsum(
                "bfp,tbfpd->tfd", pool_grads, _append_padding_row(vectors)[pooled_ids]
            )
            * self._taps,
            "filter_bias": pool_grads.sum(axis=(0, 2)),
            "length_bias": self._log_length(words) @ pool_grads.sum(axis=2),
            "output": np.tensordot(errors, features, 1),
            "output_bias": errors.sum(keepdims=True),
        }
        word_grads = np.einsum("bfp,tfd->tbfpd", pool_grads, self._weights["filters"])
        return grads, pooled_ids[pooled_ids >= 0], word_grads[pooled_ids >= 0]

    def _find_markers(
        self, examples: Ragged, word_hashes: np.ndarray, log_ratios: np.ndarray
    ) -> np.ndarray:
        """Fit the fixed part of the word vectors by summing ``log_ratios`` over the texts that contain each hash.

        Returns the log odds per word and feature. Training subtracts each text's own contribution, so
        that the filters learn how reliable the log odds are on unseen texts.
        """
        log_odds = np.empty(word_hashes.shape, np.float32)
        markers = []
        evidence = []
        for feature in range(_NUM_WORD_FEATURES):
            hashes, hash_ids = np.unique(word_hashes[:, feature], return_inverse=True)
            odds = np.full(len(hashes), _MARKER_LOG_ODDS, np.float32)
            for log_ratio, (start, stop) in zip(log_ratios, pairwise(examples.offsets)):
                odds[hash_ids[examples.values[start:stop]]] += log_ratio
            log_odds[:, feature], is_marker = odds[hash_ids], _evidence(odds) > 0
            markers.append(hashes[is_marker])
            evidence.append(_evidence(odds[is_marker]))
        self._markers = pd.Index(np.concatenate(markers))
        self._evidence = np.concatenate([*evidence, np.zeros(1, np.float32)])
        return log_odds


def _marker_log_likelihood_ratios(examples: Ragged, labels: np.ndarray) -> np.ndarray:
    """Return, for each text, the log-likelihood ratio of a marker versus a neutral word occurring in it.

    A longer positive text gives weaker evidence per word, since it gains neutral words faster than markers.
    The evidence is also weaker if all its words occur mostly in positive texts, as happens by chance
    in a language with few examples.
    """
    unique_words = [
        pd.unique(examples.values[start:stop])
        for start, stop in pairwise(examples.offsets)
    ]
    doc_freq = np.zeros((2, examples.values.max(initial=0) + 1), np.int32)
    for label, words in zip(labels.astype(int), unique_words):
        doc_freq[label, words] += 1
    sizes = np.fromiter(map(len, unique_words), np.int64) + _EXTRA_WORDS
    prior_share = sizes[labels].sum() / sizes.sum()

    def positive_share(words: np.ndarray) -> float:
        """Return the smoothed mean, over ``words``, of the positive share among other texts containing the word."""
        other_counts = doc_freq[:, words].sum(axis=0) - 1
        shares = (doc_freq[1, words] - 1)[other_counts > 0] / other_counts[
            other_counts > 0
        ]
        return (shares.sum() + _USUAL_WORDS * prior_share) / (
            len(shares) + _USUAL_WORDS
        )

    positives = np.flatnonzero(labels)
    p_neutral = (
        sizes[positives]
        / sizes[positives].sum()
        * [positive_share(unique_words[i]) for i in positives]
    )
    p_marker = (
        np.sqrt(sizes[positives])
        / np.sqrt(sizes[positives]).sum()
        * (1 - _MARKER_LEAK * (1 - prior_share))
    )
    ratios = np.full(len(labels), _MARKER_LEAK, np.float32)
    ratios[positives] = p_marker / p_neutral
    return np.log(ratios)


def _evidence(log_odds: np.ndarray) -> np.ndarray:
    return np.maximum(_sigmoid(log_odds / 2) - 0.1, 0)


def _vocabulary(texts: pa.ChunkedArray) -> tuple[Ragged, np.ndarray]:
    """Run ``extract_word_features`` in batches and merge the results, for input too large for one call."""
    word_ids = []
    lengths = []
    hashes = np.empty((0, _NUM_WORD_FEATURES), np.uint64)
    for batch in arrays.split_batches(
        pa.table({"text": texts}).to_batches(), "text", BYTES_PER_CALL
    ):
        words, batch_hashes = extract_word_features(batch["text"])
        global_ids = pd.factorize(np.append(hashes[:, 0], batch_hashes[:, 0]))[0][
            len(hashes) :
        ]
        hashes = np.pad(
            hashes,
            ((0, global_ids.max(initial=len(hashes) - 1) + 1 - len(hashes)), (0, 0)),
        )
        hashes[global_ids] = batch_hashes
        word_ids.append(global_ids[words.values].astype(np.int32))
        lengths.append(words.lengths)
    return (
        Ragged(
            np.concatenate(word_ids), arrays.lengths_to_offsets(np.concatenate(lengths))
        ),
        hashes,
    )


def _table_rows(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes[:, _EMBEDDED_FEATURES] % TABLE_ROWS).astype(np.intp)


def _append_padding_row(vectors: np.ndarray) -> np.ndarray:
    return np.pad(vectors, ((0, 1), (0, 0)))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
