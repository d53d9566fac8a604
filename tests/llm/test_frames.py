import random

from pyspark.sql import functions as F

from logrove.llm.frames import with_group_totals
from logrove.llm.graph import find_component_roots
from tests.llm.support import collect_by_id, table


def test_group_totals_are_correct_when_skewed_group_is_split_across_tasks(spark):
    df = spark.range(30_000).withColumn("group", F.expr("if(id % 3 = 0, -1, id % 100)"))
    totals_df = with_group_totals(
        df, ["group"], "id", members=(F.count("*"), F.sum), least=(F.min("id"), F.min)
    )
    expected_df = df.groupBy("group").agg(F.count("*"), F.min("id"))
    assert totals_df.count() == 30_000
    assert sorted(totals_df.drop("id").distinct().collect()) == sorted(
        expected_df.collect()
    )


def test_finds_connected_components_of_long_shuffled_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (2000, leaf) for leaf in range(1000, 1500)
    ]
    roots = collect_by_id(
        find_component_roots(table(spark, edges * 2, "node long, parent long")),
        "parent",
        "node",
    )
    assert roots == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1500), 2000], 1000
    )
