import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from logrove.llm import plans
from logrove.llm.jaccard_join import JaccardJoin
from logrove.llm.lsh_forest import Forest
from logrove.llm.plain_sql import JACCARD_CLASSES_SQL
from tests.llm.support import (
    assert_clashing_columns_survive,
    collect_by_id,
    make_documents_df,
    replace_words,
    ids,
    generate_text,
    run_sql,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, values


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_links(texts, threshold=0.8):
    shingle_sets = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in enumerate(map(shingles, texts))
        if shingle_set
    ]
    similarities = {
        (a, b): len(left & right) / len(left | right)
        for (a, left), (b, right) in combinations(shingle_sets, 2)
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def brute_force_classes(texts, threshold=0.8):
    class_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for pair in brute_force_links(texts, threshold):
        low, high = sorted(class_ids[doc_id] for doc_id in pair)
        class_ids = [low if class_id == high else class_id for class_id in class_ids]
        for doc_id in pair:
            link_counts[doc_id] += 1
    return list(zip(range(len(texts)), class_ids, link_counts))


def collect_classes(join):
    return sorted(values(join.classes(), "doc_id", "class_id", "n_links"))


def count_tiled_texts(join, find_groups):
    return sum(values(join._groups_and_tiles(find_groups)[1].count(), "count"))


def replace_with_shared_words(text, seed, num_replacements):
    """Replace random words using a three-word vocabulary, so that no near-duplicate in a large group has unique shingles."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = rng.choice("xyz")
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    """Near-duplicates above and below the threshold, a chain of cumulative edits, a shared passage and edge cases."""
    base_text = generate_text(1, 150)
    passage = generate_text(2, 60)
    chain = [generate_text(3, 120)]
    for step in range(12):
        chain.append(replace_words(chain[-1], step, 2))
    return [
        *(replace_words(base_text, seed, seed % 4) for seed in range(90)),
        *chain[::-1],
        *(
            f"{passage} {generate_text(100 + seed, 4 + seed % 30)}"
            for seed in range(90)
        ),
        *(generate_text(200 + seed, 40) for seed in range(30)),
        *[None, None, "", "", " \n", "one two", "ONE\ttwo", "one two three", "É", "é"],
        generate_text(4, 60_000),
        replace_words(generate_text(4, 60_000), 0, 50),
    ]


@pytest.mark.parametrize("block_texts", [1024, 16])
def test_classes_and_pairs_match_brute_force_regardless_of_block_size(
    spark, corpus, block_texts
):
    join = JaccardJoin(make_documents_df(spark, corpus), block_texts=block_texts)
    assert collect_classes(join) == brute_force_classes(corpus)
    assert ids(join.representatives()) == sorted(
        {class_id for _, class_id, _ in brute_force_classes(corpus)}
    )
    text_ids = collect_by_id(join.membership(), "text_id")
    expected_pairs = [
        (a, b, score)
        for (a, b), score in brute_force_links(corpus).items()
        if (text_ids[a], text_ids[b]) == (a, b)
    ]
    assert (
        sorted(values(join.pairs(), "left_id", "right_id", "similarity"))
        == expected_pairs
    )


def test_lower_threshold_uses_shorter_prefix_and_matches_brute_force(spark, corpus):
    forest = Forest(threshold=0.5, trees=48)
    assert forest.height < Forest().height
    assert collect_classes(
        JaccardJoin(make_documents_df(spark, corpus[:200]), forest)
    ) == brute_force_classes(corpus[:200], 0.5)


def test_includes_pairs_at_threshold_and_excludes_pairs_just_below(spark):
    text_pairs = [
        (
            generate_text(seed, 54),
            " ".join(generate_text(seed, 54).split()[: 44 - seed % 2]),
        )
        for seed in range(600)
    ]
    join = JaccardJoin(
        make_documents_df(spark, [text for pair in text_pairs for text in pair])
    )
    matches = values(join.pairs(), "left_id", "similarity")
    assert sorted(matches) == [(2 * seed, 0.8) for seed in range(0, 600, 2)]


def test_dense_node_matches_on_shorter_prefix_than_isolated_pair():
    def get_nodes(*paths):
        padded_paths = np.array([-(2**40), *paths, 2**40])
        (batch,) = Forest()._ascend(
            [
                pa.record_batch(
                    {"path": padded_paths, "text_id": np.arange(len(padded_paths))}
                )
            ]
        )
        return batch["node"].to_pylist()[1:-1]

    assert get_nodes(0x10101, 0x10101) == [0x10101] * 2
    assert get_nodes(0x10101, 0x10102) == []
    assert get_nodes(0x10101, 0x10102, 0x10103) == [0x10100] * 3
    assert get_nodes(*range(0x10000, 0x14000, 0x100)) == [0x10000] * 64


def test_rejects_unreachable_recall_target():
    with pytest.raises(ValueError, match="cannot reach"):
        Forest(threshold=0.1, trees=4)


def test_texts_differing_only_in_unique_shingles_match_brute_force_whether_linked_or_not(
    spark,
):
    page = generate_text(1, 100)
    bridge_text = generate_text(2, 44)
    unlinked_prefix = generate_text(3, 44)
    texts = [f"{page} visit{i % 50}" for i in range(70)] + [replace_words(page, 0, 1)]
    texts += [f"{bridge_text} {generate_text(100 + seed, 6)}" for seed in range(60)] + [
        bridge_text
    ]
    texts += [f"{unlinked_prefix} {generate_text(200 + seed, 6)}" for seed in range(60)]
    assert collect_classes(
        JaccardJoin(make_documents_df(spark, texts), block_texts=8)
    ) == brute_force_classes(texts)


def test_links_large_group_differing_only_by_counter_without_pairwise_comparison(spark):
    pages_df = spark.range(30_000).selectExpr(
        "id AS doc_id", f"concat('{generate_text(1, 40)} visit', id) AS text"
    )
    join = JaccardJoin(pages_df)
    assert count_tiled_texts(join, join._cliques) < 1000
    assert values(
        join.classes().drop("doc_id").distinct(), "class_id", "n_links", "n_copies"
    ) == [(0, 29_999, 0)]


def test_counts_links_in_clique_without_pairwise_comparison(spark):
    page = generate_text(1, 300)
    join = JaccardJoin(
        make_documents_df(
            spark, [replace_with_shared_words(page, seed, 3) for seed in range(3000)]
        ),
        block_texts=64,
    )
    assert count_tiled_texts(join, join._cliques) == 0
    assert collect_classes(join) == [(i, 0, 2999) for i in range(3000)]


def test_deduplicates_sparsely_linked_group_without_comparing_all_pairs(spark):
    page = generate_text(1, 130)
    texts = [replace_with_shared_words(page, seed, 2) for seed in range(2000)] + [
        f"{page} {generate_text(2, 31)}",
        f"{page} {generate_text(2, 30)}",
    ]
    assert len(brute_force_links(texts[:100])) < 100 * 99 / 4
    join = JaccardJoin(make_documents_df(spark, texts), block_texts=128)
    all_pairs_tiled_count = sum(
        values(join._tiling.across(join._cells, join._no_groups).count(), "count")
    )
    assert count_tiled_texts(join, join._connected_texts) < all_pairs_tiled_count / 3
    assert ids(join.representatives()) == [0, 2000]


def test_handles_null_ids_duplicate_ids_and_clashing_columns(spark):
    text = generate_text(1, 100)
    rows = [
        (1, text),
        (1, text),
        (2, replace_words(text, 0, 1)),
        (2, replace_words(text, 0, 1)),
        (None, text),
        (3, "a"),
        (3, "b"),
    ]
    join = JaccardJoin(with_clashing_columns(table(spark, rows)))
    assert collect_classes(join) == [(1, 1, 1), (2, 1, 1), (3, 3, 0)]
    deduplicated_df = join.representatives()
    assert ids(deduplicated_df) == [1, 1, 3, 3, None]
    assert_clashing_columns_survive(deduplicated_df)


def test_empty_input_returns_no_classes(spark):
    assert collect_classes(JaccardJoin(make_documents_df(spark, []))) == []


def test_plan_matches_reference_sql(spark, small_data_dir):
    expected = run_sql(small_data_dir, JACCARD_CLASSES_SQL, "documents")
    assert_same_rows(plans.jaccard_join(spark, small_data_dir), expected)
