"""Tests for the conversation prefix trie. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import pytest

from scrubline.llm.prefix_trie import build_prefix_trie, turn_digest
from scrubline.llm.ternary_tree import Path, TernaryTree
from tests.llm.support import with_conflicting_columns
from tests.support import collect_tuples

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_prefix_trie(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts = {
        prefix: sum(node[:-1] == prefix for node in ids_by_prefix if node)
        for prefix in ids_by_prefix
    }
    rows = []
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if conversations[conv_id] == prefix
        )
        metrics = (
            len(conv_ids),
            child_counts[prefix],
            sum(not child_counts[node] for node in subtree),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(node[-1][1])
                for node in subtree
                if node
            ),
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        rows.append(
            (
                conv_ids[0],
                len(prefix),
                parent_id,
                *metrics,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sorted(rows, key=lambda row: row[:2])


@pytest.mark.parametrize("shard_turns", [1, 40])
def test_merged_shards_match_reference_trie(spark, as_if_large, shard_turns):
    rng = random.Random(shard_turns)
    turn_pool = [
        ("user", "hi"),
        ("use", "rhi"),
        ("bot", "hi"),
        ("", ""),
        ("bot", "héllo 😀"),
    ]
    random_conversations = [
        tuple(rng.choices(turn_pool, [8, 1, 3, 1, 3], k=rng.randint(0, 6)))
        for _ in range(400)
    ]
    conversations = dict(
        zip(
            rng.sample(range(-50, 2000), 600),
            random_conversations + [tuple(turn_pool[:3])] * 200,
        )
    )
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id bigint"
    )
    trie = build_prefix_trie(
        spark.createDataFrame(rng.sample(rows, len(rows)), TURN_SCHEMA),
        conv_ids_df,
        shard_turns,
    )
    assert collect_tuples(
        trie.with_end_digests().drop("turn_id")
    ) == reference_prefix_trie(conversations)
    assert collect_tuples(trie.ends, "member", "depth") == sorted(
        (conv_id, len(turns)) for conv_id, turns in conversations.items()
    )


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "x" * 1_000_000
    rows = [
        (1, None, None, None),
        (1, -5, "user", long_text),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
        (2, 1, "user", long_text),
    ]
    rows += [
        (3, 0, "", ""),
        (3, 1, "user", f"{long_text}y"),
        (None, 0, "user", "nobody's"),
    ]
    rows += [
        (conv_id, 7, "user", text)
        for conv_id, texts in ((4, "ab"), (5, "ba"))
        for text in texts
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, TURN_SCHEMA),
        "digest",
        "length",
        "turn_id",
        "step",
        "_slice",
    )
    trie = build_prefix_trie(turns_df)
    assert collect_tuples(
        trie.nodes,
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_leaves",
        "saved_tokens",
    ) == [
        (1, 0, None, 5, 3, 1_000_002),
        (1, 1, 1, 3, 2, 1_000_000),
        (1, 2, 1, 2, 1, 1_000_000),
        (2, 3, 1, 1, 1, 0),
        (3, 2, 1, 1, 1, 0),
        (4, 1, 1, 2, 1, 2),
        (4, 2, 4, 2, 1, 1),
    ]
    last_turn_df = trie.nodes.filter("conv_id = 3").join(trie.turns, "turn_id")
    assert collect_tuples(last_turn_df, "digest") == collect_tuples(
        turns_df.filter("endswith(text, 'xy')").select(turn_digest())
    )


def test_empty_table_has_no_root_node(spark):
    assert (
        build_prefix_trie(spark.createDataFrame([], TURN_SCHEMA))
        .with_end_digests()
        .count()
        == 0
    )


def test_median_first_insertion_balances_sorted_siblings():
    level, height = [
        TernaryTree([Path([turn], [1], [turn]) for turn in range(5000)]).root.equal
    ], 0
    while level:
        level, height = [
            child for node in level for child in (node.lower, node.higher) if child
        ], height + 1
    assert height == math.ceil(math.log2(5001))


def test_long_conversations_do_not_hit_recursion_limit():
    turns = list(range(50_000))
    root, *descendants = TernaryTree([Path(turns, [2] * len(turns), [7, 8])]).summarize(
        before=None
    )
    assert len(descendants) == len(turns) and root[:7] == (
        7,
        0,
        None,
        2,
        1,
        1,
        2 * len(turns),
    )
