import random
from collections import Counter, defaultdict

import pytest

from logrove.llm import mixing, plans
from logrove.llm.mixing import MixConfig
from tests.llm.support import (
    assert_clashing_columns_survive,
    collect_by_id,
    generate_text,
    uses_python_udf,
    table,
    with_clashing_columns,
)
from tests.support import records, values

DOCUMENTS = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"
RECIPE = MixConfig(block_tokens=4, shard_tokens=200)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["b", "b", "c", None]
    return [
        (doc_id, generate_text(doc_id, rng.randrange(60)), rng.choice(sources))
        for doc_id in range(300)
    ]


def run_mixing(spark, docs_df, weights, config=RECIPE):
    sizes_df = mixing.count_document_tokens(docs_df)
    targets_df = mixing.compute_source_targets(
        sizes_df, table(spark, weights, WEIGHTS), config
    )
    return targets_df, mixing.select_spans(
        sizes_df, mixing.compute_shard_quotas(targets_df, config), config
    )


def reference_capped_allocation(sizes, weights, epochs=3):
    """Allocate tokens by weight, iteratively capping sources at ``epochs`` times their size and redistributing the excess."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_tokens = sum(sizes.values()) - sum(capped.values())
        allocations = {
            source: remaining_tokens * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: epochs * sizes[source]
            for source in uncapped_weights
            if allocations[source] > epochs * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


@pytest.mark.parametrize("seed", range(3))
def test_targets_match_reference_capped_allocation(spark, seed):
    rng = random.Random(seed)
    sizes = {source: rng.choice([0, 5, 5, 80, 2000]) for source in [*"abcdefgh", None]}
    weights = {source: float(rng.choice([1, 2, 5])) for source in sizes}
    sizes_df = table(spark, sizes.items(), "source string, size long")
    targets_df = mixing.compute_source_targets(
        sizes_df, table(spark, weights.items(), WEIGHTS)
    )
    assert collect_by_id(targets_df, "target", "source") == pytest.approx(
        reference_capped_allocation(sizes, weights)
    )


def test_quotas_match_sequential_sainte_lague_apportionment(spark):
    targets = {"a": 5300.0, "b": 700.0, "c": 700.0, "d": 301.5, None: 998.5}
    block_counts = Counter()
    expected = defaultdict(list)
    for block in range(2000):
        next_source = max(
            targets, key=lambda source: targets[source] / (2 * block_counts[source] + 1)
        )
        expected[block // 50, next_source].append(block_counts[next_source])
        block_counts[next_source] += 1
    targets_df = table(
        spark,
        [(*pair, 10**6) for pair in targets.items()],
        "source string, target double, source_size long",
    )
    quotas = {
        (row["shard"], row["source"]): row
        for row in records(mixing.compute_shard_quotas(targets_df, RECIPE))
    }
    blocks = {
        key: [row["first_block"] + block for block in range(row["quota"])]
        for key, row in quotas.items()
    }
    assert blocks == expected


def test_spans_fill_equal_shards_and_meet_targets_without_token_reuse_within_epoch(
    spark, corpus
):
    targets_df, spans_df = run_mixing(
        spark,
        table(spark, corpus, DOCUMENTS),
        [("hot", 1.0), ("b", 2.0), ("c", 9.0), (None, 1.0)],
    )
    assert not uses_python_udf(spans_df)
    tokens = [
        (row, token)
        for row in records(spans_df)
        for token in range(row["start"], row["end"])
    ]
    assert len({(row["doc_id"], row["epoch"], token) for row, token in tokens}) == len(
        tokens
    )
    assert all(row["epoch"] < 3 and token < row["size"] for row, token in tokens)
    assert Counter(row["source"] for row, _ in tokens) == pytest.approx(
        collect_by_id(targets_df, "target", "source"), abs=4
    )
    tokens_per_shard = Counter(row["shard"] for row, _ in tokens)
    assert {tokens_per_shard[shard] for shard in range(max(tokens_per_shard))} == {200}


def test_selection_depends_on_seed_but_not_row_order(spark, corpus):
    def collect_spans(rows, seed):
        _, spans_df = run_mixing(
            spark,
            table(spark, rows, DOCUMENTS),
            [("hot", 1.0), ("b", 1.0)],
            MixConfig(seed=seed),
        )
        return sorted(values(spans_df, "doc_id", "epoch", "shard", "start", "end"))

    assert (
        collect_spans(corpus, 1)
        == collect_spans(corpus[::-1], 1)
        != collect_spans(corpus, 2)
    )


def test_mixed_documents_contain_text_of_selected_spans(spark):
    long_text = " \n" + generate_text(1, 20_000).replace("7 ", "7\t\n")
    rows = [(1, long_text, "a")] * 2 + [
        (1, "shorter", "a"),
        (2, " two  words ", "a"),
        (None, "no id", "a"),
    ]
    docs_df = with_clashing_columns(
        table(spark, [*rows, (3, None, "a"), (4, "", None)], DOCUMENTS)
    )
    _, spans_df = run_mixing(
        spark, docs_df, [("a", 1.0)], MixConfig(block_tokens=1, shard_tokens=3000)
    )
    mixed_df = mixing.build_mixed_documents(docs_df, spans_df)
    chunks = sorted(values(mixed_df, "doc_id", "shard", "text"))
    assert (
        "".join(text for doc_id, _, text in chunks if doc_id == 1) == long_text.lstrip()
    )
    assert [text for doc_id, _, text in chunks if doc_id != 1] == [" two  words "]
    assert_clashing_columns_survive(mixed_df)


def test_invalid_or_missing_weights_give_zero_target_and_duplicate_weights_are_summed(
    spark,
):
    sizes_df = table(
        spark, [(source, 100) for source in "abcdef"], "source string, size long"
    )
    weights = [
        ("a", 1.0),
        ("a", 1.0),
        ("b", 2.0),
        ("c", None),
        ("d", -1.0),
        ("e", float("nan")),
        ("absent", 5.0),
    ]
    targets = collect_by_id(
        mixing.compute_source_targets(sizes_df, table(spark, weights, WEIGHTS)),
        "target",
        "source",
    )
    assert targets == {"a": 300, "b": 300, "c": 0, "d": 0, "e": 0, "f": 0}


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_corpus_without_tokens_returns_no_spans(spark, rows):
    assert run_mixing(spark, table(spark, rows, DOCUMENTS), [("a", 1.0)])[1].isEmpty()


def test_plan_meets_source_targets_within_tolerance(spark, data_dir):
    rows = records(plans.source_mix(spark, data_dir))
    sizes = Counter()
    selected_tokens = Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
        selected_tokens[row["source"]] += row["taken"]
    targets = reference_capped_allocation(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    )
    assert len(rows) == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    assert all(
        row["taken"] <= 3 * row["size"] and row["source_size"] == sizes[row["source"]]
        for row in rows
    )
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)
    assert selected_tokens == pytest.approx(targets, rel=0.01)
