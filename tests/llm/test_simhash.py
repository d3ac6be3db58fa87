"""Test SimHash fingerprints, the grid-based Hamming join and connected components against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from rankfold.functions.frames import create_local_dataframe
from rankfold.llm import queries
from rankfold.llm.components import find_connected_components
from rankfold.llm.hamming_join import (
    SEGMENTS,
    assign_tiles,
    grid_masks,
    manhattan_distance,
    segment_popcounts,
    find_spanning_edges,
)
from rankfold.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    evaluate_on_texts,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    }


def make_fingerprints_df(spark, fingerprints: dict[int, int]):
    signed_rows = [(i, bits - (bits >> 63 << 64)) for i, bits in fingerprints.items()]
    return create_local_dataframe(spark, signed_rows, "id long, fingerprint long")


def test_edge_case_fingerprints_match_reference(spark):
    fingerprints = evaluate_on_texts(spark, EDGE_CASE_TEXTS, fingerprint("text"))
    assert [bits % 2**64 for bits in fingerprints] == list(
        map(reference_simhash, EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize("distance", range(6))
def test_every_combination_of_changed_segments_is_excluded_by_a_grid_mask(distance):
    masks = np.array(grid_masks(distance)).view(np.uint64)
    changed_bits = np.array(
        [
            sum(3 << 2 * i for i in segments)
            for segments in combinations(range(SEGMENTS), distance)
        ],
        np.uint64,
    )
    assert (changed_bits[:, None] & masks == 0).any(axis=1).all()
    assert np.bitwise_count(masks).min() >= 32


def test_embedding_distance_is_lower_bound_on_hamming_distance(spark):
    fingerprints = np.random.default_rng(8).integers(2**64, size=300, dtype=np.uint64)
    df = make_fingerprints_df(spark, dict(enumerate(fingerprints.tolist()))).orderBy(
        "id"
    )
    packed = (
        df.select(segment_popcounts(df.fingerprint))
        .toArrow()[0]
        .to_numpy()
        .view(np.uint64)
    )
    popcounts = np.bitwise_count(
        fingerprints[:, None] >> np.arange(0, 64, 2, dtype=np.uint64) & 3
    ).astype(int)
    distances = manhattan_distance(packed[1:], packed[:-1])
    assert (distances == np.abs(np.diff(popcounts, axis=0)).sum(axis=1)).all()
    assert (distances <= np.bitwise_count(fingerprints[1:] ^ fingerprints[:-1])).all()


@pytest.mark.parametrize("distance, tile_rows", [(4, 2048), (4, 16), (2, 64)])
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, distance, tile_rows
):
    rng = random.Random(9)
    hashes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(900):
        hashes.append(
            rng.choice(hashes)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    hashes += [hashes[5] ^ rng.getrandbits(11) for _ in range(500)]
    fingerprints = dict(enumerate(rng.sample(sorted(set(hashes)), len(set(hashes)))))
    edges = {
        tuple(sorted(edge))
        for edge in find_spanning_edges(
            make_fingerprints_df(spark, fingerprints), distance, tile_rows
        ).collect()
    }
    expected = find_near_duplicate_pairs(fingerprints, distance)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected)


def test_skewed_cell_is_split_without_replicating_rows_or_losing_connectivity(spark):
    # Setting one bit per segment gives every fingerprint the same embedding; swapping a segment's bits flips two bits.
    rng = random.Random(11)
    hashes = [
        sum(rng.choice([1, 2]) << 2 * i for i in range(SEGMENTS)) for _ in range(700)
    ]
    hashes += [
        bits ^ sum(3 << 2 * i for i in rng.sample(range(SEGMENTS), rng.randint(1, 3)))
        for bits in hashes[:300]
    ]
    fingerprints = dict(enumerate(hashes))
    df = make_fingerprints_df(spark, fingerprints)
    tile_sizes = [
        size
        for _, size in assign_tiles(df, 4, tile_rows=64)
        .groupBy("tile")
        .count()
        .collect()
    ]
    assert (
        sum(tile_sizes) == len(grid_masks(4)) * len(fingerprints)
        and max(tile_sizes) < 10
    )
    edges = find_spanning_edges(df, 4, tile_rows=64).collect()
    assert edges and reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )


def test_connected_components_handle_long_path_star_and_degenerate_edges(spark):
    rng = random.Random(10)
    path = rng.sample(range(-40, 40), 80)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(500, 900)),
        (7000, 7000),
        (7001, 7002),
        (7002, 7001),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(160)
    ]
    roots = find_connected_components(
        create_local_dataframe(spark, [*edges, (None, 1)], "a long, b long")
    ).collect()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(roots) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_deduplication_keeps_one_row_per_group(spark):
    base_text = " ".join(f"w{i}" for i in range(3000))
    rows = [
        (5, base_text),
        (3, f"{base_text} tail"),
        (9, base_text.upper()),
        (1, None),
        (2, " "),
    ]
    rows += [(4, "alone"), (4, "alone"), (None, "x")]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string")
    )
    groups = [
        (row.doc_id, row.component_id)
        for row in near_duplicate_groups(docs).orderBy("doc_id").collect()
    ]
    assert groups == [
        (None, None),
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (4, 4),
        (5, 3),
        (9, 3),
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and sorted(
        row.doc_id for row in deduped_df.collect()
    ) == [1, 3, 4]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, medium_data, sample_documents):
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"]) for doc in sample_documents
    }
    components = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    expected = [
        (doc_id, f"{bits:016x}", components[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert (
        sorted(queries.near_duplicate_components(spark, medium_data).collect())
        == expected
    )
    assert len(set(components.values())) < len(set(fingerprints.values()))
