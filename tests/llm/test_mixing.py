"""Test data mixing against sequential reference implementations of targets and sampling. All documents are synthetic."""

import math
import struct
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
import xxhash

from coldtrail.llm.mixing import MixConfig, mix, plan_mix, assign_cyclic_weights
from tests.compare import assert_rows
from tests.llm.corpus import make_edge_case_rows, results, words_of

SOURCE_DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def compute_expected_targets(sizes: dict, weights: dict, config: MixConfig) -> dict:
    """Allocate the word budget by weight, repeatedly capping sources that exceed their limit and redistributing the excess."""
    capped = {source: 0 for source in sizes if not weights.get(source)}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining_budget = Fraction(config.budget_share) * sum(sizes.values()) - sum(
            capped.values()
        )
        allocations = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            over_limit := [
                source
                for source in uncapped
                if allocations[source] > config.max_copies * sizes[source]
            ]
        ):
            return {
                source: float(target)
                for source, target in (capped | allocations).items()
            }
        capped |= {source: config.max_copies * sizes[source] for source in over_limit}


def spark_hash(*fields: bytes) -> int:
    state = 42
    for field in fields:
        state = xxhash.xxh64_intdigest(field, state)
    return state - (state >> 63 << 64)


def select_by_pivotal_sampling(
    docs: list[tuple], probability: float, config: MixConfig, levels: int
) -> set[int]:
    def hash_key(key, *salts):
        return spark_hash(
            *(struct.pack("<q", part) for part in key),
            *(struct.pack("<i", salt) for salt in salts),
        )

    def draw_uniform(key, level):
        return (hash_key(key, config.seed, level) % 2**64 >> 11) / 2**53

    sizes = {
        (doc_id, spark_hash(text.encode(), source.encode())): len(words_of(text))
        for doc_id, text, source in docs
    }
    mass, selected = {key: size * probability for key, size in sizes.items()}, set()
    nodes = {
        key: hash_key(key, config.seed) % math.ceil(len(docs) / config.fan_in)
        for key in sizes
    }
    for level in range(1, levels + 1):
        pivots = {}
        for key in sorted(nodes):
            if (pivot := pivots.setdefault(nodes[key], key)) != key:
                max_gain = min(sizes[pivot] - mass[pivot], mass[key])
                max_loss = min(mass[pivot], sizes[key] - mass[key])
                delta = (
                    max_gain
                    if draw_uniform(key, level) < max_loss / (max_gain + max_loss)
                    else -max_loss
                )
                mass[pivot], mass[key] = mass[pivot] + delta, mass[key] - delta
                receiver, donor = (pivot, key) if delta > 0 else (key, pivot)
                is_full = math.isclose(mass[receiver], sizes[receiver])
                pivots[nodes[key]], selected = (
                    donor if is_full else receiver
                ), selected | ({receiver} if is_full else set())
        nodes = {key: node // config.fan_in for node, key in pivots.items()}
    (last_key,) = nodes
    return {
        doc_id
        for doc_id, _ in selected
        | (
            {last_key}
            if draw_uniform(last_key, 0) * sizes[last_key] < mass[last_key]
            else set()
        )
    }


def test_copy_counts_match_sequential_pivotal_sampling(rng, documents, frame):
    config = MixConfig(1.5, 2, seed=7, fan_in=4)
    weights = {"hot": 3, "a": 5, "b": 2, "c": 0.7, "tiny": 9}
    sources = rng.choices(list(weights), [60, 15, 15, 15, 2], k=400)
    rows = [
        (doc_id, "w " * rng.randint(1, 300), source)
        for doc_id, source in enumerate(sources)
    ]
    by_source = {
        source: [row for row in rows if row[2] == source] for source in weights
    }
    expected = []
    sizes = {
        source: sum(len(words_of(text)) for _, text, _ in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes, weights, config).items():
        base_copies, probability = divmod(target / sizes[source], 1)
        selected_ids = (
            select_by_pivotal_sampling(by_source[source], probability, config, levels=4)
            if probability
            else set()
        )
        for doc_id, text, _ in by_source[source]:
            size = len(words_of(text))
            copies = int(base_copies) + (doc_id in selected_ids)
            expected.append(
                (doc_id, size, sizes[source], target, copies, copies * size)
            )
        source_rows = expected[-len(by_source[source]) :]
        assert abs(sum(row[-1] for row in source_rows) - target) < max(
            row[1] for row in source_rows
        )
    plan_df = plan_mix(
        documents(rows, SOURCE_DOCS_SCHEMA),
        frame(WEIGHTS_SCHEMA, weights.items()),
        config,
    )
    assert_rows(plan_df.select("doc_id", "mix.*"), expected)


def test_sampling_rate_is_independent_of_document_size(spark):
    docs = spark.range(8 * 2000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(pow(2, id % 8))) AS text",
        "string(id div 8) AS source",
    )
    plan_df = plan_mix(
        docs, assign_cyclic_weights(docs, [1]), MixConfig(1.3, 2, fan_in=3)
    )
    rates = plan_df.groupBy("mix.size").agg({"mix.copies": "avg"}).collect()
    assert len(rates) == 8 and all(
        rate == pytest.approx(1.3, abs=0.04) for _, rate in rates
    )


def test_weights_cycle_over_sources_in_code_point_order(documents, setting):
    sources = ["", "B", "a", "a10", "a2", "é", "～", "\U0001f642", None]
    with setting("spark.sql.adaptive.coalescePartitions.enabled", False):
        weights = assign_cyclic_weights(
            documents([(1, "", source) for source in sources * 2], SOURCE_DOCS_SCHEMA),
            [5, 2, 1],
        )
    assert_rows(weights, zip(sources, [5.0, 2.0, 1.0] * 3))


def test_handles_edge_case_rows_and_weights(documents, frame):
    rows = [
        (*row, source)
        for row in make_edge_case_rows()
        for source in (None, "unweighted", "void")
    ] + [(1, None, "wordless")]
    weights = [
        (None, 1.0),
        (None, 2.0),
        ("void", float("nan")),
        ("void", -1.0),
        ("void", None),
        ("wordless", 9.0),
    ]
    docs = documents(rows, SOURCE_DOCS_SCHEMA)
    weights = frame(WEIGHTS_SCHEMA, weights)
    config = MixConfig(0.5, 2, fan_in=2)
    plan_rows = results(docs, plan_mix(docs, weights, config), "mix")
    source_size = sum(len(words_of(text)) for _, text in make_edge_case_rows())
    plans_by_doc = defaultdict(set)
    expected_copies = Counter()
    for row in plan_rows:
        assert row.mix[:2] == (
            len(words_of(row.text)),
            source_size * (row.source != "wordless"),
        )
        assert row.mix.target == pytest.approx(1.5 * source_size * (row.source is None))
        assert row.mix.copies in (
            (1, 2) if row.mix.size and row.source is None else (0,)
        )
        plans_by_doc[row[:3]].add(row.mix)
        expected_copies.update(
            (*row[:-1], copy_index + 1) for copy_index in range(row.mix.copies)
        )
    assert all(len(plans) == 1 for plans in plans_by_doc.values())
    assert (
        Counter(map(tuple, mix(docs.repartition(5), weights, config).collect()))
        == expected_copies
    )


def test_oversized_budget_caps_every_document_at_max_copies(documents):
    docs = documents([(1, "a b", "x"), (2, "c", "y")], SOURCE_DOCS_SCHEMA)
    plan_df = plan_mix(
        docs, assign_cyclic_weights(docs, [9, 1]), MixConfig(10, 3), output_col="weight"
    )
    assert_rows(plan_df.select("weight.target", "weight.taken"), [(6.0, 6), (3.0, 3)])


def test_empty_input_returns_empty_mix(documents):
    docs = documents([], SOURCE_DOCS_SCHEMA)
    assert mix(docs, assign_cyclic_weights(docs, [1])).isEmpty()
