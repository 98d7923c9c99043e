"""The toxicity model: word and character n-gram features, sliding windows, and training on document-level labels."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termcast.llm import gru
from termcast.llm.arrays import (
    binary_array,
    get_binary_buffers,
    hash_strings,
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    lookup_indices,
    concat_ranges,
    reduce_segments,
)
from termcast.llm.batches import chunks, release_memory
from termcast.llm.words import TokenizedTexts, shingle_hashes, split_words

WINDOW_WORDS, STRIDE_WORDS = 128, 64
NGRAM_SIZES = (4, 5, 6)
EMBEDDING_SIZE, HIDDEN_UNITS = 4, 8
MIN_DOCUMENTS = 3
EPOCHS = 5
STEPS_PER_EPOCH = 50
WINDOWS_PER_CLASS = 32
LEARNING_RATE, EMBEDDING_RATE = 0.03, 0.05
# Hashing needs dozens of bytes of working memory per character, so input is processed in chunks of this size.
HASHING_CHUNK_BYTES = 1 << 18

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OTHER_PUNCTUATION = "¡¿«»‘’‚“”„…–—"


class Embedding(NamedTuple):
    """A learned vector for each hash in `keys`, plus a final zero row for out-of-vocabulary hashes."""

    keys: np.ndarray
    vectors: np.ndarray


class Spelling(NamedTuple):
    """Each word's row indices into the word and character n-gram embedding tables."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_offsets: np.ndarray

    def of(self, word_codes: np.ndarray) -> "Spelling":
        counts = self.gram_offsets[word_codes + 1] - self.gram_offsets[word_codes]
        ngram_rows = self.gram_rows[
            concat_ranges(self.gram_offsets[word_codes], counts)
        ]
        return Spelling(
            self.word_rows[word_codes], ngram_rows, lengths_to_offsets(counts)
        )

    def gram_weights(self) -> np.ndarray:
        return (
            np.maximum(np.diff(self.gram_offsets), 1).astype(np.float32)[:, None]
            ** -0.5
        )


class ToxicityModel(NamedTuple):
    words: Embedding
    grams: Embedding
    network: gru.Network

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability: the maximum over its windows, or 0 if it has no words."""
        tokens = tokenize(texts)
        windows = Windows(tokens)
        ngrams, ngram_offsets = hash_char_ngrams(tokens.vocabulary)
        word_rows = lookup_indices(hash_strings(tokens.vocabulary), self.words.keys)
        features = Spelling(
            word_rows, lookup_indices(ngrams, self.grams.keys), ngram_offsets
        )
        max_logits = reduce_segments(
            np.maximum, self.logits(features, windows), windows.offsets, empty=-np.inf
        )
        return gru.sigmoid(max_logits.astype(np.float64))

    def inputs(self, features: Spelling) -> np.ndarray:
        """Concatenate each word's embedding with the scaled sum of its n-gram embeddings, and append a padding row."""
        rows = features.gram_rows
        offsets = features.gram_offsets
        sums = np.column_stack(
            [
                reduce_segments(np.add, column[rows], offsets)
                for column in self.grams.vectors.T.copy()
            ]
        )
        vectors = np.hstack(
            [self.words.vectors[features.word_rows], sums * features.gram_weights()]
        )
        return np.pad(vectors, ((0, 1), (0, 0)))

    def logits(self, features: Spelling, windows: "Windows") -> np.ndarray:
        vectors = self.inputs(features)
        batch_logits = [
            gru.logits(self.network, vectors, batch)
            for batch in windows.batches(gru.WINDOW_BATCH_SIZE)
        ]
        return np.concatenate([np.empty(0, np.float32), *batch_logits])


class Windows:
    """Overlapping sliding windows that cover every word. The windows of text i are `offsets[i]:offsets[i + 1]`."""

    def __init__(self, tokens: TokenizedTexts):
        lengths = np.diff(tokens.offsets)
        last_start = np.maximum(lengths - WINDOW_WORDS, 0)
        counts = -(-last_start // STRIDE_WORDS) + (lengths > 0)
        self.texts = segment_ids(counts)
        self.offsets = lengths_to_offsets(counts)
        self.padding = len(tokens.vocabulary)
        self._starts = tokens.offsets[self.texts] + np.minimum(
            STRIDE_WORDS * concat_ranges(0, counts), last_start[self.texts]
        )
        self._ends = tokens.offsets[self.texts + 1]
        self._codes = tokens.codes

    def words(self, window_idx: np.ndarray | slice) -> np.ndarray:
        """Return the word codes of the selected windows, with shape [step, window]."""
        positions = self._starts[window_idx] + np.arange(WINDOW_WORDS)[:, None]
        return np.where(
            positions < self._ends[window_idx],
            self._codes.take(positions, mode="clip"),
            self.padding,
        )

    def batches(self, size: int) -> Iterator[np.ndarray]:
        return (
            self.words(slice(start, start + size))
            for start in range(0, len(self.texts), size)
        )

    def highest(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window, skipping texts that have no windows."""
        return np.lexsort((-scores, self.texts))[np.unique(self.offsets)[:-1]]


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words with punctuation removed."""
    data, offsets = get_binary_buffers(texts)
    cleaned = binary_array(
        np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8),
        offsets,
    )
    tokens = split_words(cleaned.view(pa.large_string()))
    return tokens._replace(
        vocabulary=pc.utf8_trim(pc.utf8_lower(tokens.vocabulary), _OTHER_PUNCTUATION)
    )


def hash_char_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return character n-gram hashes and per-word offsets. Each word is padded with a space on both sides."""
    ngrams, counts = zip(
        *[
            _get_ngrams_and_counts(chunk)
            for chunk in (vocabulary[:0], *chunks(vocabulary, HASHING_CHUNK_BYTES))
        ]
    )
    return np.concatenate(ngrams), lengths_to_offsets(np.concatenate(counts))


def _get_ngrams_and_counts(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    data, offsets = get_binary_buffers(vocabulary)
    padded = np.insert(data, np.repeat(offsets, 2)[1:-1], ord(" ")).tobytes().decode()
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    counts = {size: np.maximum(lengths - size + 1, 0) for size in NGRAM_SIZES}
    offsets = lengths_to_offsets(sum(counts.values()))
    starts = lengths_to_offsets(lengths)[:-1]
    ngrams = np.empty(offsets[-1], np.uint32)
    write_offsets = offsets[:-1].copy()
    rolling_hashes = code_points
    for size in range(2, max(NGRAM_SIZES) + 1):
        rolling_hashes = (
            rolling_hashes[:-1] * np.uint32(0x9E3779B1) + code_points[size - 1 :]
        )
        if size in counts:
            ngrams[concat_ranges(write_offsets, counts[size])] = rolling_hashes[
                concat_ranges(starts, counts[size])
            ]
            write_offsets += counts[size]
    return ngrams, np.diff(offsets)


def fit(texts: pa.Array, labels: np.ndarray, seed: int) -> ToxicityModel:
    """Train a model on document-level labels using multiple-instance learning.

    Labels do not identify which part of a text is toxic, so each epoch scores all windows and trains on each text's
    highest-scoring one: the likely toxic passage in a positive example, and the hardest negative in a clean one. The
    first dimension of each embedding is initialized from how strongly its word or n-gram is associated with toxic
    texts. These values also select the windows for the first epoch.
    """
    rng = np.random.default_rng(seed)
    unique_idx = _deduplicate_texts(texts, labels)
    tokens, labels = tokenize(texts.take(unique_idx)), labels[unique_idx]
    release_memory()
    word_embedding, ngram_embedding, features = _init_embeddings(tokens, labels, rng)
    release_memory()
    model = ToxicityModel(
        word_embedding,
        ngram_embedding,
        gru.init_network(2 * EMBEDDING_SIZE, HIDDEN_UNITS, rng),
    )
    if len(np.unique(labels)) < 2:
        model.network.offset[:] = np.log(
            (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        )
        return model

    windows = Windows(tokens)
    optimizer = gru.Adam(model.network)
    word_scores = model.inputs(features)[:, ::EMBEDDING_SIZE].sum(axis=1) ** 2
    initial_scores = np.concatenate(
        [
            word_scores[batch].sum(axis=0)
            for batch in windows.batches(gru.WINDOW_BATCH_SIZE)
        ]
    )
    indices_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
    for epoch in range(EPOCHS):
        top_windows = windows.highest(
            model.logits(features, windows) if epoch else initial_scores
        )
        for _ in range(STEPS_PER_EPOCH):
            sample_idx = np.concatenate(
                [
                    rng.choice(class_idx, WINDOWS_PER_CLASS)
                    for class_idx in indices_by_class
                ]
            )
            batch = windows.words(top_windows[sample_idx])
            gradient = _train_embeddings(
                model, features, batch, windows.padding, labels[sample_idx]
            )
            optimizer.step(gradient, LEARNING_RATE * (1 - epoch / EPOCHS))
    return model


def _train_embeddings(
    model: ToxicityModel,
    features: Spelling,
    batch: np.ndarray,
    padding_code: int,
    labels: np.ndarray,
) -> gru.Network:
    """Apply one SGD step to the batch's word and n-gram embeddings, and return the network's gradient."""
    word_codes = np.union1d(batch, [padding_code])
    features = features.of(word_codes[:-1])
    gradient, d_inputs = gru.compute_gradients(
        model.network, model.inputs(features), word_codes.searchsorted(batch), labels
    )
    word_updates, ngram_updates = np.hsplit(
        -EMBEDDING_RATE * np.clip(d_inputs[:-1], -1, 1), 2
    )
    ngram_updates = np.repeat(
        ngram_updates * features.gram_weights(), np.diff(features.gram_offsets), axis=0
    )
    updates = (model.words, features.word_rows, word_updates), (
        model.grams,
        features.gram_rows,
        ngram_updates,
    )
    for embedding, rows, update in updates:
        np.add.at(embedding.vectors, rows, update)
        embedding.vectors[-1] = 0
    return gradient


def _deduplicate_texts(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return the indices that remain after dropping near-duplicates and texts without words.

    A near-duplicate shares any of its three MinHash values with an earlier text of the same label. Without
    deduplication, every rare word in a heavily duplicated toxic text would appear toxic.
    """
    signatures = [np.empty((0, 3), np.uint64)]
    for chunk in chunks(texts, HASHING_CHUNK_BYTES):
        shingles, offsets = shingle_hashes(tokenize(chunk), 5)
        signatures.append(
            reduce_segments(
                np.minimum,
                splitmix64(shingles[:, None] + np.arange(3, dtype=np.uint64)),
                offsets,
            )
        )
    signatures = np.vstack(signatures)
    unique_idx = np.flatnonzero(signatures.any(axis=1))
    for keys in signatures.T + labels.astype(np.uint64):
        unique_idx = np.intersect1d(unique_idx, np.unique(keys, return_index=True)[1])
    return unique_idx


def _document_frequencies(
    tokens: TokenizedTexts, word_ids: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's document frequency across all texts and across toxic texts only."""
    counts = np.zeros((2, word_ids.max(initial=-1) + 1))
    for label, codes in zip(labels, np.split(tokens.codes, tokens.offsets[1:-1])):
        counts[label, np.unique(word_ids[codes])] += 1
    return counts.sum(axis=0), counts[1]


def _init_embeddings(
    tokens: TokenizedTexts, labels: np.ndarray, rng: np.random.Generator
) -> tuple:
    hashes, word_ids = np.unique(hash_strings(tokens.vocabulary), return_inverse=True)
    doc_freq, toxic_freq = _document_frequencies(tokens, word_ids, labels)
    base_rate = toxic_freq.sum() / (doc_freq.sum() + 1)

    def init_embedding(
        keys: np.ndarray, n_total: np.ndarray, n_toxic: np.ndarray
    ) -> Embedding:
        in_vocab = n_total >= MIN_DOCUMENTS
        vectors = rng.normal(0, 0.02, (np.count_nonzero(in_vocab), EMBEDDING_SIZE))
        vectors[:, 0] = (
            4
            * np.maximum(
                _wilson_lower_bound(n_toxic[in_vocab], n_total[in_vocab]) - base_rate, 0
            )
            / (1 - base_rate)
        )
        return Embedding(
            keys[in_vocab], np.pad(vectors, ((0, 1), (0, 0))).astype(np.float32)
        )

    ngrams, ngram_offsets = hash_char_ngrams(tokens.vocabulary)
    unique_ngrams = np.sort(ngrams)
    unique_ngrams = unique_ngrams[
        np.flatnonzero(np.diff(unique_ngrams, prepend=unique_ngrams[:1] + 1))
    ]
    word_weights = (
        np.array([doc_freq, toxic_freq])[:, word_ids] / np.bincount(word_ids)[word_ids]
    )
    ngram_counts = np.zeros((2, len(unique_ngrams)))
    for chunk in np.array_split(np.arange(len(word_ids)), 16):
        counts = ngram_offsets[chunk + 1] - ngram_offsets[chunk]
        positions = concat_ranges(ngram_offsets[chunk], counts)
        ngrams[positions] = lookup_indices(ngrams[positions], unique_ngrams)
        ngram_counts += [
            np.bincount(
                ngrams[positions], np.repeat(weights[chunk], counts), len(unique_ngrams)
            )
            for weights in word_weights
        ]

    word_embedding = init_embedding(hashes, doc_freq, toxic_freq)
    ngram_embedding = init_embedding(unique_ngrams, *ngram_counts)
    ngram_rows = lookup_indices(unique_ngrams, ngram_embedding.keys)[ngrams]
    features = Spelling(
        lookup_indices(hashes, word_embedding.keys)[word_ids], ngram_rows, ngram_offsets
    )
    return word_embedding, ngram_embedding, features


def _wilson_lower_bound(
    successes: np.ndarray, trials: np.ndarray, z: float = 3.0
) -> np.ndarray:
    """Return the lower bound of the Wilson score interval for a proportion."""
    return (
        successes
        + z * z / 2
        - z * np.sqrt(successes * (trials - successes) / trials + z * z / 4)
    ) / (trials + z * z)
