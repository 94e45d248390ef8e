"""Test SimHash clustering against a brute-force pairwise comparison."""

import pytest
import xxhash

from coldtrail.llm.components import connected_components
from coldtrail.llm.simhash import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_near_duplicate_edges,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    results,
    words_of,
)


def signed(number):
    return number - (number >> 63 << 64)


def simhash(text):
    words = words_of(text, lower=True)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def cluster_by_hamming_distance(fingerprints, max_distance):
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


@pytest.fixture
def rows(rng):
    texts = [generate_text(rng, 400) for _ in range(6)]
    for _ in range(60):
        words = rng.choice(texts).split()
        words[rng.randrange(len(words))] = generate_text(rng, 1)
        texts.append(" ".join(words))
    texts += [texts[0].upper(), texts[1].replace(" ", "\n\t"), *[texts[2]] * 30]
    texts += ["one", "two words", "ONE", "É a", "é a"]
    return [
        *zip(rng.sample(range(500), len(texts)), texts),
        *make_edge_case_rows(40_000),
    ]


def test_clusters_match_brute_force(documents, rows):
    fingerprints = {row: simhash(row[1]) for row in rows}
    clusters = cluster_by_hamming_distance(set(fingerprints.values()), 4)
    docs = documents(rows)
    assert max(map(len, clusters.values())) > 3
    for row in results(docs, cluster_near_duplicates(docs), "near_duplicates"):
        fingerprint = fingerprints[row.doc_id, row.text]
        member_ids = [
            doc_id
            for (doc_id, _), other in fingerprints.items()
            if other in clusters[fingerprint]
        ]
        min_id = min(
            (doc_id for doc_id in member_ids if doc_id is not None), default=None
        )
        assert tuple(row.near_duplicates) == (fingerprint, min_id, len(member_ids))


def test_keeps_exactly_one_row_per_cluster(documents, rows):
    fingerprints = {row: simhash(row[1]) for row in rows}
    clusters = cluster_by_hamming_distance(set(fingerprints.values()), 4)
    first_by_cluster = {}
    docs = documents(rows)
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        first_by_cluster.setdefault(clusters[fingerprints[row]], row)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), first_by_cluster.values())


@pytest.mark.parametrize("distance, tile_size", [(0, 100), (1, 100), (4, 7), (7, 100)])
def test_edges_preserve_connectivity_at_any_distance_or_tile_size(
    frame, rng, distance, tile_size
):
    def flip_bits(value, bits):
        return value ^ sum(1 << bit for bit in bits)

    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(60))]
    values += [
        flip_bits(value, rng.sample(range(64), distance + extra))
        for value in values
        for extra in (0, 0, 1)
    ]
    values += [
        flip_bits(values[5], rng.sample(range(30), rng.randrange(9)))
        for _ in range(150)
    ]
    fingerprints = set(map(signed, values))
    edges = collect_rows(
        find_near_duplicate_edges(
            frame("fingerprint BIGINT", zip(fingerprints)), distance, tile_size
        )
    )
    assert find_connected_components(
        fingerprints, edges
    ) == cluster_by_hamming_distance(fingerprints, distance)


def test_connected_components_of_shuffled_path_star_and_cycles(frame, rng):
    path = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((400, leaf) for leaf in range(100, 700)),
        (900, 900),
        (801, 800),
        (800, 801),
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_rows(connected_components(frame("a BIGINT, b BIGINT", edges)), expected)


def test_empty_input_has_no_clusters(frame):
    assert cluster_near_duplicates(frame(DOCS_SCHEMA, [])).isEmpty()
