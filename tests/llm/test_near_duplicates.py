import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from pitwall.llm import near_duplicates, queries
from pitwall.llm.minhash import MinHash
from pitwall.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.comparison import to_multiset, to_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    random_text,
    load_sample_documents,
    words,
)


def shingle_set(text):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force_near_duplicates(rows):
    shingle_sets = [shingle_set(text) for _, text in rows]
    inverted_index = defaultdict(list)
    groups = [{i} for i in range(len(rows))]
    for i, shingles in enumerate(shingle_sets):
        for j, overlap in Counter(
            j for shingle in shingles for j in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 75 * len(shingles | shingle_sets[j]):
                for member in (merged := groups[i] | groups[j]):
                    groups[member] = merged
        for shingle in shingles:
            inverted_index[shingle].append(i)
    min_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def apply_random_edits(rng, original, edit_count):
    edited = list(original)
    for position in rng.sample(range(len(edited)), edit_count):
        edited[position] = f"edit{rng.random()}"
    return " ".join(edited)


def make_edge_case_corpus():
    """Build transitive duplicate chains, copies above and below the similarity threshold, and boilerplate-heavy texts."""
    rng = random.Random(1)
    sequence = words(rng, 400)
    original = words(rng, 90)
    boilerplate = random_text(rng, 40)
    texts = [" ".join(sequence[start : start + 60]) for start in range(0, 340, 7)]
    texts += [apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(120)]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(3, 25))}" for _ in range(80)
    ]
    # Sharing 3 of 4 shingles exactly meets the Jaccard threshold; 2 of 3 falls below it.
    texts += [
        "a b c d e f g h",
        "A\tb  c\nd e f g",
        "p q r s t u v",
        "p q r s t u",
        "É x",
        "é x",
        "k l",
        "K L",
        "l k",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents()]


def test_groups_match_brute_force_with_small_block_size(spark, as_if_large):
    rows = make_edge_case_corpus()
    assert to_multiset(
        near_duplicate_groups(documents(spark, rows), block_documents=16)
    ) == to_multiset(brute_force_near_duplicates(rows))


def test_query_matches_brute_force(spark, sample_dir):
    assert to_multiset(queries.near_duplicates(spark, sample_dir)) == to_multiset(
        brute_force_near_duplicates(load_sample_documents(sample_dir))
    )


@pytest.fixture
def seats(monkeypatch):
    """Record the number of tile assignments in each of the two merge passes."""
    counts = []
    original_links = near_duplicates._links

    def links_spy(tiles_df, *args):
        counts.append(tiles_df.count())
        return original_links(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    return counts


def test_templated_texts_avoid_all_pairs_comparison(spark, seats):
    rng = random.Random(4)
    template = random_text(rng, 44)
    rows = [
        (doc_id, f"{template} {doc_id} {random_text(rng, 8 + doc_id % 9)}")
        for doc_id in range(500)
    ]
    assert near_duplicate_groups(documents(spark, rows)).filter("kept").count() == 500
    assert seats[0] > 500 and seats[1] == 0


def test_large_group_deduplicates_to_one_full_row_with_linear_work(spark, seats):
    rng = random.Random(2)
    original = words(rng, 150)
    rows = [(doc_id, apply_random_edits(rng, original, 1)) for doc_id in range(600)]
    rows += [
        rows[0],
        (0, rows[1][1]),
        (None, rows[2][1]),
        (700, None),
        (701, ""),
        (702, "alone"),
        (702, "alone"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(to_tuples(deduplicated_df.select("doc_id"))) == [
        (0,),
        (700,),
        (701,),
        (702,),
    ]
    assert sum(seats) < 10 * len(rows)


def test_empty_input_has_no_groups(spark):
    groups_df = near_duplicate_groups(documents(spark, []))
    assert (
        groups_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and groups_df.isEmpty()
    )


def test_minhash_collisions_at_threshold_are_binomial():
    rng, minhash = random.Random(3), MinHash()
    sequences = [words(rng, 84) for _ in range(2000)]
    left_signatures, right_signatures = (
        minhash.sketch(pa.array([" ".join(sequence[window]) for sequence in sequences]))
        .field("signature")
        .flatten()
        .to_numpy()
        for window in (slice(74), slice(10, None))
    )
    collisions = (
        (left_signatures == right_signatures)
        .reshape(-1, minhash.coordinates)
        .sum(axis=1)
    )
    assert collisions.mean() == pytest.approx(
        96, abs=0.5
    ) and collisions.var() == pytest.approx(24, rel=0.15)
    assert collisions.min() >= minhash.least_matches > minhash.coordinates / 2


def test_minhash_rejects_too_few_coordinates_for_false_negative_rate():
    with pytest.raises(ValueError, match="coordinates"):
        MinHash(coordinates=4)
