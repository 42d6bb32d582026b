"""Test the distributed operators against brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from claimsieve.operators import gaps, graphs, joins, ordering
from claimsieve.operators.spelling import find_fuzzy_matches
from tests.support import to_multiset, settings


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts_df = spark.range(0, 600, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 50, 7)) as key"
    )
    lookup_df = spark.range(0, 40, 2).selectExpr("id as key", "-id as value")
    assert to_multiset(
        joins.join_lookup(facts_df, lookup_df, ["key"], how)
    ) == to_multiset(facts_df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_duplicate_rows_of_hot_key_are_spread_across_partitions(spark):
    facts_df = spark.range(0, 1200, numPartitions=12).selectExpr("0L as key")
    joined_df = joins.join_lookup(
        facts_df, spark.range(3).toDF("key"), ["key"], "inner"
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 700
    )


@pytest.mark.parametrize("stored", [False, True])
def test_broadcast_eligibility_depends_on_size_in_bytes(spark, stored):
    narrow_df = spark.range(10).selectExpr(
        "struct('a' as text) as key", "array(id) as ids"
    )
    wide_df = spark.range(10).selectExpr("struct(repeat('a', 200) as text) as key")
    with settings(spark, {joins.BROADCAST_LIMIT_CONF_KEY: "1000"}):
        assert [
            joins.measure_for_broadcast(df, stored)[1] for df in (narrow_df, wide_df)
        ] == [True, False]


def test_duplicate_keys_do_not_fan_out_filtering_joins(spark, any_size):
    facts_df = spark.range(0, 300, numPartitions=3).selectExpr("id % 3 as key")
    keys_df = spark.range(100).selectExpr("id % 2 as key", "id as other")
    assert to_multiset(joins.join_lookup(facts_df, keys_df, ["key"], "left_semi")) == {
        (0,): 100,
        (1,): 100,
    }
    assert to_multiset(joins.join_lookup(facts_df, keys_df, ["key"], "left_anti")) == {
        (2,): 100
    }
    assert to_multiset(joins.filter_by_keys(facts_df, keys_df, ["key"])) == {
        (0,): 100,
        (1,): 100,
    }


def test_highly_compressed_keys_are_deduplicated_before_broadcast(
    spark, tmp_path, monkeypatch
):
    spark.range(3_000_000).selectExpr("'the same key' as key").write.parquet(
        str(tmp_path / "keys")
    )
    keys_df = spark.read.parquet(str(tmp_path / "keys"))
    broadcast_row_counts = []
    assert not joins.measure_for_broadcast(keys_df)[1]
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_row_counts.append(df.count()) or df
    )
    joins.filter_by_keys(keys_df, keys_df, ["key"])
    assert broadcast_row_counts == [1]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_running_totals_and_preceding_sums_span_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "POSITIONS_PER_BLOCK", 7)
    rng = random.Random(0)
    rows = [
        (rng.choice([None, "hot", "hot", "hot", "cold"]), step, rng.randint(-9, 9))
        for step in range(200)
    ]
    expected_totals, expected_preceding = set(), set()
    for group in (None, "hot", "cold"):
        steps, amounts = zip(
            *((step, amount) for key, step, amount in rows if key == group)
        )
        expected_totals |= {
            (step, total, sum(amounts))
            for step, total in zip(steps, accumulate(amounts))
        }
        expected_preceding |= {
            (step, sum(amounts[max(0, i - 5) : i]) if i else None)
            for i, step in enumerate(steps)
        }

    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, step int, amount int"
    )
    totals_df = ordering.with_running_totals(
        df, ["key"], ["step"], {"total": col("amount")}
    )
    assert to_multiset(
        totals_df.select("step", "total", "total_overall")
    ) == dict.fromkeys(expected_totals, 1)
    preceding_df = ordering.with_preceding_sums(df, ["key"], ["step"], ["amount"], 5)
    assert to_multiset(preceding_df.select("step", "amount_before")) == dict.fromkeys(
        expected_preceding, 1
    )


def test_gaps_at_block_boundaries(spark):
    rng = random.Random(0)
    boundaries = [
        block * width
        for width in (gaps.MASK_WIDTH, gaps.ARRAY_WIDTH)
        for block in (-2, -1, 0, 1, 2)
    ]
    numbers_by_claim = {
        claim: {
            boundary + rng.randint(-2, 2)
            for boundary in rng.sample(boundaries, rng.randint(1, 2))
            for _ in range(4)
        }
        for claim in range(300)
    }
    numbers_by_claim[300] = set(range(-200, 200))
    numbers_by_claim[301] = {-999_999_999, 999_999_999}
    expected_gaps = {
        (claim, before, after, after - before - 1)
        for claim, numbers in numbers_by_claim.items()
        for before, after in pairwise(sorted(numbers))
        if after - before > 1
    }
    expected_summaries = {
        (
            claim,
            len(claim_gaps),
            sum(gap[3] for gap in claim_gaps),
            min(gap[1] for gap in claim_gaps) + 1,
        )
        for claim in numbers_by_claim
        if (claim_gaps := [gap for gap in expected_gaps if gap[0] == claim])
    }
    expected_ranks = {
        (claim, number, rank)
        for claim, numbers in numbers_by_claim.items()
        for rank, number in enumerate(sorted(numbers))
    }

    rows = [
        (claim, number)
        for claim, numbers in numbers_by_claim.items()
        for number in (*numbers, *numbers, None)
    ]
    df = spark.createDataFrame(rows, "claim int, line_number int")
    assert to_multiset(gaps.list_gaps(df, ["claim"])) == dict.fromkeys(expected_gaps, 1)
    assert to_multiset(
        gaps.summarize_gaps(gaps.build_line_number_masks(df, ["claim"]), ["claim"])
    ) == dict.fromkeys(expected_summaries, 1)
    assert to_multiset(
        gaps.compute_partial_gap_counts(
            gaps.build_line_number_masks(df, ["claim"]), []
        ).agg(F.sum("gap_count"))
    ) == {(len(expected_gaps),): 1}
    assert to_multiset(gaps.rank_line_numbers(df, ["claim"])) == dict.fromkeys(
        expected_ranks, 1
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, monkeypatch):
    monkeypatch.setattr(graphs, "LINKS_PER_CHUNK", 50)
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(400)] + [
        (-(2**63), -node) for node in range(1, 200)
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node.update(dict.fromkeys(merged, merged))

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        labels = graphs.connected_components(
            spark.createDataFrame(edges, "source long, target long")
        ).collect()
    actual_components = defaultdict(set)
    for node, component in labels:
        actual_components[component].add(node)
    assert len(labels) == len(component_by_node)
    assert set(map(frozenset, actual_components.values())) == set(
        map(frozenset, component_by_node.values())
    )


def test_connected_components_are_independent_of_edge_order(spark, monkeypatch):
    monkeypatch.setattr(graphs, "LINKS_PER_CHUNK", 40)
    edges = [(node, node + 1) for node in range(60) if node % 20]

    def compute_labels(ordered_edges):
        edges_df = spark.createDataFrame(
            ordered_edges, "source long, target long"
        ).coalesce(1)
        return to_multiset(graphs.connected_components(edges_df))

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        assert compute_labels(edges) == compute_labels(edges[::-1])


def test_roots_resolve_for_long_chains_and_are_null_for_cycles(spark):
    parents = {node: node - 1 for node in range(1, 70)}
    parents |= {100: 100, 101: 102, 102: 103, 103: 101} | {
        node: node - 1 for node in range(104, 300)
    }
    edges_df = spark.createDataFrame(
        [("plan", *edge) for edge in parents.items()],
        "scope string, node int, parent int",
    )
    expected = {
        (node, 0, node) if node < 100 else (node, None, None): 1 for node in parents
    }
    assert (
        to_multiset(
            graphs.resolve_roots(edges_df, ["scope"]).select("node", "root", "depth")
        )
        == expected
    )


def test_fuzzy_matches_are_exactly_the_pairs_within_edit_distance_one(spark):
    rng = random.Random(0)
    texts, codes = (
        {"".join(rng.choices("AB😀", k=rng.randint(0, 5))) for _ in range(80)}
        for _ in range(2)
    )

    def edit_distance(text, code):
        if not text or not code:
            return len(text + code)
        if text[0] == code[0]:
            return edit_distance(text[1:], code[1:])
        return 1 + min(
            edit_distance(text[1:], code),
            edit_distance(text, code[1:]),
            edit_distance(text[1:], code[1:]),
        )

    expected = {
        (text, code, edits): 1
        for text in texts
        for code in codes
        if (edits := edit_distance(text, code)) <= 1
    }
    matches_df = find_fuzzy_matches(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        spark.createDataFrame([(code,) for code in codes], "code string"),
    )
    assert to_multiset(matches_df) == expected
