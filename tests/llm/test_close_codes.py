import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from legwork.llm.close_codes import close_groups, compute_hamming_radius
from tests.support import collect_rows


@pytest.mark.parametrize("lane_items", [24, 1000])
def test_groups_cover_all_bucket_pairs_within_radius_with_few_false_positives(
    spark, as_if_large, lane_items
):
    rng = np.random.default_rng(1)
    centres = rng.random((400, 128)) < 0.5
    clusters = centres[[0] * 80 + [1] * 12 + [*range(2, 60)] * 2 + [*range(60, 400)]]
    chain = np.logical_xor.accumulate(rng.random((60, 128)) < 0.06)
    bits = np.vstack([clusters ^ (rng.random(clusters.shape) < 0.04), chain])
    entries = [
        (bucket, n, np.packbits(code).tobytes())
        for n, code in enumerate(bits)
        for bucket in (0, 1 + n % 40)
    ]
    groups_df = close_groups(
        spark.createDataFrame(entries, "bucket long, node long, code binary"),
        12,
        lane_items,
    )
    members = defaultdict(list)
    for group, node in collect_rows(groups_df, "group", "node"):
        members[group].append(node)
    candidate_pairs = {
        pair for nodes in members.values() for pair in combinations(nodes, 2)
    }
    true_pairs = set(
        map(
            tuple,
            np.argwhere(np.triu((bits[:, None] != bits).sum(axis=2) <= 12, 1)).tolist(),
        )
    )
    assert true_pairs <= candidate_pairs and len(candidate_pairs) < 2 * len(true_pairs)


def test_hamming_radius_is_smallest_within_tail_probability_bound():
    def tail_probability(radius: int) -> float:
        return sum(
            math.comb(100, bits) * 0.1**bits * 0.9 ** (100 - bits)
            for bits in range(radius + 1, 101)
        )

    radius = compute_hamming_radius(np.array([0.9, 0.1]), 100, 1e-6)
    assert tail_probability(radius) <= 1e-6 < tail_probability(radius - 1)
