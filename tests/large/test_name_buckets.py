from __future__ import annotations

import random

from scrubline.operators import similarity
from tests.test_similarity import (
    reference_similar_pairs,
    collect_similar_pairs,
    generate_random_words,
)


def test_singleton_buckets_are_excluded_from_join(spark, shuffles, monkeypatch):
    joined_fractions = []
    original_join = similarity.even_join

    def join_spy(left_df, right_df, keys, *args, **kwargs):
        if keys == ["bucket"]:
            joined_fractions.append(
                left_df.count() / kwargs.get("census", left_df).count()
            )
        return original_join(left_df, right_df, keys, *args, **kwargs)

    monkeypatch.setattr(similarity, "even_join", join_spy)
    rng = random.Random(0)
    texts = [generate_random_words(rng, 9, 9, 9) for _ in range(150)]
    texts += [text[2:] + "y" for text in texts[:10]]
    assert (
        collect_similar_pairs(spark, texts, 90)
        == reference_similar_pairs(texts, 90)
        != []
    )
    assert max(joined_fractions) < 0.2
