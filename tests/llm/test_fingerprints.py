"""Tests for Order MinHash against its theoretical collision probability."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    TextGenerator,
    collect_by_id,
    documents,
    edge_case_documents,
    edge_case_texts,
    find_plan_nodes,
    fraction_true,
)
from tests.support import make_df
from tillroll.llm.fingerprints import (
    fingerprint_to_hex,
    fingerprint_documents,
    fingerprint_similarity,
    order_minhash,
)


def compute_similarities(spark, pairs: list[tuple[str, str]], **options) -> list[float]:
    fingerprints = (order_minhash(F.col(column), **options) for column in "ab")
    df = make_df(spark, "a string, b string", pairs).select(
        fingerprint_similarity(*fingerprints)
    )
    return [value for (value,) in df.collect()]


def expected_similarity(text_a: str, text_b: str) -> float:
    """Return the probability that two word occurrences are in both texts, in the same order."""

    def index_occurrences(text: str) -> dict[tuple[str, int], int]:
        counts, positions = Counter(), {}
        for position, word in enumerate(text.split()):
            counts[word] += 1
            positions[word, counts[word]] = position
        return positions

    a = index_occurrences(text_a)
    b = index_occurrences(text_b)
    return fraction_true(
        all(word in a and word in b for word in (x, y))
        and (a[x] < a[y]) == (b[x] < b[y])
        for x, y in combinations(a.keys() | b.keys(), 2)
    )


@pytest.mark.parametrize("change", ["replace", "rotate", "shuffle", "repeat"])
def test_similarity_estimates_ordered_pair_agreement(spark, change):
    rng, pairs = random.Random(1), []
    for _ in range(30):
        words = [f"w{rng.getrandbits(30)}" for _ in range(200)]
        changed = {
            "replace": words[:150] + [f"new{word}" for word in words[150:]],
            "rotate": words[100:] + words[:100],
            "shuffle": rng.sample(words, len(words)),
            "repeat": words + words[:100],
        }[change]
        pairs.append((" ".join(words), " ".join(changed)))
    expected = sum(expected_similarity(*pair) for pair in pairs[:5]) / 5
    assert expected < 0.6
    assert sum(compute_similarities(spark, pairs, k=1)) / len(pairs) == pytest.approx(
        expected, abs=0.05
    )


def test_similarity_decreases_with_edit_count(spark):
    generator = TextGenerator(2)
    text = generator.text(2000)
    others = [generator.edited(text, n_edits) for n_edits in (0, 40, 200, 600)] + [
        TextGenerator(3).text(2000)
    ]
    similarities = compute_similarities(spark, [(text, other) for other in others])
    assert similarities == sorted(set(similarities), reverse=True)
    assert similarities[0] == 1 and similarities[-1] == 0


def test_supports_character_shingles(spark):
    genome = "".join(random.Random(4).choices("ACGT", k=3000))
    mutated = genome[:1500] + "TT" + genome[1510:]
    assert compute_similarities(spark, [(genome, mutated)]) == [0]
    assert (
        compute_similarities(spark, [(genome, mutated)], k=12, unit="(?s).")[0] > 0.85
    )


def test_handles_edge_cases_and_empty_input(spark):
    df = fingerprint_documents(edge_case_documents(spark))
    fingerprints = collect_by_id(
        df.withColumn("hex", fingerprint_to_hex(F.col("fingerprint"))), "hex"
    )
    assert fingerprints.keys() == edge_case_texts().keys()
    assert {len(fingerprint) for fingerprint in fingerprints.values()} == {64 * 8}
    assert fingerprints[1] == fingerprints[2] == fingerprints[3] != fingerprints[4]
    assert fingerprints[8] == fingerprints[-(2**63)] != fingerprints[9]
    assert fingerprint_documents(documents(spark, [])).count() == 0


def test_fingerprint_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    df = fingerprint_documents(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    assert find_plan_nodes(df, ["Exchange", "Python", "Arrow"]) == []
