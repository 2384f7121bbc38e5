import random
import re
from itertools import combinations

import pytest
import xxhash

from cabcast.llm.jobs import simhash_groups
from cabcast.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.comparing import table, values
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    make_line,
    find_connected_components,
    with_conflicting_columns,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_distance_at_every_depth(distance):
    fixed_mask = 0
    while (
        len(free_bits := [bit for bit in range(64) if not fixed_mask >> bit & 1])
        > distance
    ):
        masks = build_covering_masks(distance, fixed_mask)
        assert all(mask & fixed_mask == fixed_mask != mask for mask in masks)
        for flipped_bits in combinations(free_bits, distance):
            assert any(
                not mask & sum(1 << bit for bit in flipped_bits) for mask in masks
            )
        fixed_mask = masks[0]


@pytest.mark.parametrize(("distance", "bucket_size"), [(2, 1024), (2, 4), (3, 40)])
def test_groups_match_brute_force_regardless_of_bucket_size(
    spark, distance, bucket_size
):
    rng = random.Random(6)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(63), rng.randint(2, 4)))
        for _ in range(400)
    )
    fingerprints = dict(
        enumerate(rng.choice(centres) ^ flip_mask for flip_mask in flip_masks)
    )
    fingerprints_df = table(
        spark, "doc_id bigint, fingerprint bigint", fingerprints.items()
    )
    groups = dict(
        values(
            group_fingerprints(fingerprints_df, distance, bucket_size),
            "doc_id",
            "component_id",
        )
    )
    assert groups == reference_clusters(fingerprints, distance)
    assert 3 < len(set(groups.values())) < 400


def test_job_matches_brute_force_on_full_table(spark, small_dir):
    texts = values(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts}
    groups = reference_clusters(fingerprints, 2)
    expected = [
        (doc_id, f"{fingerprint:016x}", groups[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert sorted(
        values(
            simhash_groups(spark, small_dir), "doc_id", "fingerprint", "component_id"
        )
    ) == sorted(expected)


def test_handles_edge_case_rows(spark):
    long_text = make_line(random.Random(7), 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \x0b\n"),
        (4, "Two WORDS"),
        (5, "two\twords"),
        (5, "two\twords"),
        (6, "É é"),
    ]
    rows += [
        (7, long_text),
        (8, f"{long_text} end"),
        (9, "an exact tie here"),
        (None, "two words"),
    ]
    components = [1, 1, 1, 4, 4, 4, 6, 7, 7, 9, None]
    corpus_df = with_conflicting_columns(documents(spark, rows), "fingerprint", "kept")
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in find_near_duplicate_groups(corpus_df).collect()
    ]
    expected = [
        (doc_id, reference_simhash(text), component)
        for (doc_id, text), component in zip(rows, components)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    deduplicated = drop_near_duplicates(corpus_df).orderBy("doc_id").collect()
    assert [row.doc_id for row in deduplicated] == [
        None,
        1,
        4,
        6,
        7,
        9,
    ] and conflicting_columns_preserved(deduplicated)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
