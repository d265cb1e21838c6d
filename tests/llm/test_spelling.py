"""Spelling variants against a search over all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from tankwatch.llm.spelling import count_words, group_spelling_variants, near_words


def one_edit(a: str, b: str) -> bool:
    if not a or not b or a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def plain_groups(counts: dict[str, int]) -> set[tuple]:
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    usual = {a: min(near[a], key=lambda b: (-counts[b], b)) for a in counts if near[a]}
    form = {a: b for a, b in usual.items() if counts[b] >= 2 * counts[a]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(a, form.get(a), root(a), n, len(near[a]), counts.get(form.get(a))) for a, n in counts.items()}


def test_groups_equal_a_search_over_all_pairs(spark):
    rng = random.Random(3)
    counts = {"".join(rng.choices("abé", k=rng.randint(1, 6))): rng.randint(1, 60) for _ in range(250)}
    counts |= {"a" * n: n for n in range(1, 9)} | {"x" * 3000: 9, "x" * 2999: 2, "y" + "x" * 2999: 1, "": 3}
    words = spark.createDataFrame([*counts.items()], "word string, n long")
    found = group_spelling_variants(words).collect()
    assert {tuple(r) for r in found} == plain_groups(counts) and len(found) == len(counts)


def test_words_are_runs_of_letters(spark):
    texts = ["Étage étage ÉTAGE x1stone2", "STONE stone-stone", None, "", "tiny " * 9, "Größe größe größe größe"]
    documents = spark.createDataFrame([(t, "own") for t in texts], "text string, n string")
    # Only A-Z is lower-cased, so the accented capital stays another letter.
    assert {tuple(r) for r in count_words(documents).collect()} == {("stone", 4), ("größe", 4)}
    expected = Counter({"Étage": 2, "étage": 1, "stone": 4, "größe": 4})
    assert dict(count_words(documents, min_count=1).collect()) == expected


def test_no_words(spark):
    nothing = spark.createDataFrame([], "text string")
    assert near_words(count_words(nothing)).count() == 0
    assert group_spelling_variants(count_words(nothing)).count() == 0
