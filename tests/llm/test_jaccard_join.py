import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from termcast.llm import components, minhash
from termcast.llm.arrays import splitmix64
from termcast.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_records,
    table,
    vocabulary,
    split_words,
)


def brute_force_jaccard_join(texts: list[str | None]) -> list[dict]:
    texts = [text or "" for text in texts]
    tokenized_texts = [split_words(text.lower()) for text in texts]
    shingles = [
        (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in tokenized_texts
    ]

    def is_near_duplicate(i: int, j: int) -> bool:
        return (
            texts[i] == texts[j]
            or 5 * len(shingles[i] & shingles[j])
            >= 4 * len(shingles[i] | shingles[j])
            > 0
        )

    adjacency = [
        [j for j in range(len(texts)) if is_near_duplicate(i, j)]
        for i in range(len(texts))
    ]
    cluster_ids = list(range(len(texts)))
    while cluster_ids != (
        propagated_ids := [
            min(cluster_ids[j] for j in neighbors) for neighbors in adjacency
        ]
    ):
        cluster_ids = propagated_ids
    return [
        {
            "doc_id": i,
            "class_id": cluster_ids[i],
            "n_links": len(neighbors) - 1,
            "copy_of": texts.index(texts[i]),
            "n_similar_texts": len({texts[j] for j in neighbors}) - 1,
        }
        for i, neighbors in enumerate(adjacency)
    ]


def make_near_duplicate_texts() -> list[str | None]:
    rng, words = random.Random(3), vocabulary(5000)

    def replace_random_words(tokens: list[str], n_edits: int) -> list[str]:
        positions = rng.sample(range(len(tokens)), n_edits)
        return [
            rng.choice(words) if position in positions else word
            for position, word in enumerate(tokens)
        ]

    base_text = rng.choices(words, k=200)
    shared_prefix = rng.choices(words, k=60)
    long_text = rng.choices(words, k=400)
    threshold_text = rng.sample(words, 104)
    texts = [replace_random_words(base_text, rng.randint(0, 7)) for _ in range(70)]
    texts += [
        shared_prefix + rng.choices(words, k=rng.randint(3, 60)) for _ in range(60)
    ]
    texts += [long_text[start : start + 100] for start in range(0, 300, 8)]
    texts += [threshold_text, threshold_text[:84], threshold_text[21:]]
    texts = [
        " ".join(text) for text in texts + [rng.choices(words, k=50) for _ in range(20)]
    ]
    texts += [texts[0]] * 20 + [
        texts[1].upper(),
        "two words",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[2:],
    ]
    rng.shuffle(texts)
    return texts


def test_clusters_and_links_match_brute_force_across_many_blocks(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("termcast.llm.skew.MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("termcast.llm.skew.MAX_HOT_KEYS", 300)
    texts = make_near_duplicate_texts()
    assert collect_records(
        cluster_near_duplicates(make_documents(spark, texts), block_size=12)
    ) == brute_force_jaccard_join(texts)


def test_keeps_one_row_per_cluster_and_preserves_extra_columns(spark):
    text = " ".join(vocabulary(100))
    rows = [
        (5, text, "a"),
        (5, text, "a"),
        (9, text + " more", None),
        (None, text, "b"),
        (1, None, "c"),
        (2, "", "c"),
    ]
    docs_df = table(spark, rows).withColumns(
        {name: F.lit("kept") for name in ("id", "class_id", "_other", "row")}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [
        (row["doc_id"], row["class_id"]) for row in collect_records(deduplicated_df)
    ] == [(1, "kept"), (5, "kept"), (None, "kept")]


def test_duplicate_ids_keep_text_with_lowest_hash(spark):
    lowest_hash_text, *other_texts = sorted(
        ("one", "two", "three"), key=lambda text: hashlib.sha256(text.encode()).digest()
    )
    docs_df = table(
        spark,
        [
            (1, other_texts[0], "a"),
            (1, lowest_hash_text, "b"),
            (1, other_texts[1], "c"),
            (2, other_texts[0], "d"),
        ],
    )
    rows = collect_records(drop_near_duplicates(docs_df))
    assert [(row["doc_id"], row["text"]) for row in rows] == [
        (1, lowest_hash_text),
        (2, other_texts[0]),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(("shared", "share_surviving"), [(160, 1.0), (80, 0.0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, share_surviving
):
    n_pairs, n_exclusive = 500, (200 - shared) // 2
    unions = splitmix64(np.arange(200 * n_pairs)).reshape(n_pairs, 200)
    sets = np.vstack([unions[:, :-n_exclusive], unions[:, n_exclusive:]])
    offsets = np.arange(len(sets) + 1) * sets.shape[1]
    band_keys, sketches = minhash.compute_sketches(
        sets.ravel(), offsets, *minhash.choose_lsh_bands(0.8, 1e-6)
    )
    left = np.arange(n_pairs)
    right = np.arange(n_pairs) + n_pairs
    retained, _ = minhash.prune_pairs(
        minhash.reshape_by_stage(sketches),
        left,
        right,
        minhash.min_matches_per_stage(0.8, 1e-9),
    )
    assert len(retained) == share_surviving * n_pairs
    assert (band_keys[left] == band_keys[right]).mean() == pytest.approx(
        (shared / 200) ** 5, abs=0.015
    )


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    path = random.Random(0).sample(range(40), 40)
    edges_df = table(
        spark,
        [*zip(path, path[1:]), *[(999, leaf) for leaf in range(100, 160)], (7, 7)],
        "a long, b long",
    )
    expected = [(node, 0) for node in range(40)] + [
        (node, 100) for node in [*range(100, 160), 999]
    ]
    assert (
        sorted(map(tuple, components.connected_components(edges_df).collect()))
        == expected
    )
