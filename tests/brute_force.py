"""Synthetic text corpora, and assertions that verify substring results by brute-force pairwise comparison."""

import random
from collections import defaultdict
from functools import cache
from itertools import permutations


def make_related_texts(
    seed: int, alphabet: str, max_base_length: int = 300, count: int = 37
) -> list[tuple[str, str]]:
    """Generate random texts with duplicates, near-duplicates and spliced variants; some IDs have multiple texts."""
    rng = random.Random(seed)

    def make_text(max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    texts = [make_text(max_base_length) for _ in range(count // 6)] + [
        make_text(3) for _ in range(count // 12)
    ]
    while len(texts) < count:
        parent = rng.choice(texts)
        start, end = sorted(rng.choices(range(len(parent)), k=2))
        variants = [
            parent,
            parent[:start] + make_text(1) + parent[start + 1 :],
            make_text(30) + parent[start:end] + make_text(30),
            parent[start:],
        ]
        texts.append(rng.choice(variants))
    rows = [(str(rng.randrange(count * 5 // 6)), text) for text in texts]
    return [*rows, rows[0], ("loner", "?!?!"), ("loner", "?!?!?")]


def make_periodic_texts() -> list[tuple[str, str]]:
    texts = [
        "A" * 700,
        "A" * 400 + "C" + "A" * 90,
        "G" + "A" * 400 + "CT",
        "AC" * 300,
        "CA" * 200 + "G",
        "é" * 250,
    ]
    return [
        (str(index), text)
        for index, text in enumerate([*texts, "è" + "é" * 200, "ACG" * 100, "A" * 31])
    ]


def make_skewed_texts() -> list[tuple[str, str]]:
    """Generate a skewed corpus in which a third of the texts are identical and another third share a long motif."""
    rng = random.Random(5)
    duplicate_text, motif, *base_texts = (
        "".join(rng.choices("ACGT", k=45)) for _ in range(42)
    )
    texts = (
        [duplicate_text] * 20
        + [base[:20] + motif + base[20:] for base in base_texts[:20]]
        + base_texts[20:]
    )
    return [(str(index), text) for index, text in enumerate(texts)]


CORPORA = {
    "genes": make_related_texts(1, "ACGT"),
    # Characters that share leading or trailing UTF-8 bytes, plus a null byte and a byte order mark.
    "unicode": make_related_texts(2, "a\0\néèĩ€₭\U0001d6d9\U0001d6da\ufeff"),
    "periodic": make_periodic_texts(),
    "dominated": make_skewed_texts(),
}


@cache
def common_length(first: str, second: str) -> int:
    length = 0
    for start in range(len(first)):
        while (
            start + length < len(first) and first[start : start + length + 1] in second
        ):
            length += 1
    return length


def compute_pairwise_lcs_lengths(rows) -> dict[str, dict[str, int]]:
    lcs_lengths = defaultdict(dict)
    for (left_id, left_text), (right_id, right_text) in permutations(set(rows), 2):
        if left_id != right_id:
            lcs_lengths[left_id][right_id] = max(
                lcs_lengths[left_id].get(right_id, 0),
                common_length(*sorted((left_text, right_text))),
            )
    return lcs_lengths


def holds(rows, text_id, substring: str) -> bool:
    return any(text_id == row_id and substring in row_text for row_id, row_text in rows)


def assert_best_matches(actual, rows) -> None:
    """Assert that ``actual`` contains the longest match for each ID, as ``(id, shared_text, match_length)`` rows."""
    expected = {
        text_id: max(partner_lengths.values())
        for text_id, partner_lengths in compute_pairwise_lcs_lengths(rows).items()
    }
    assert sorted((text_id, length) for text_id, _, length in actual) == sorted(
        expected.items()
    )
    for text_id, text, length in actual:
        assert len(text) == length and holds(rows, text_id, text)
        assert any(
            holds(rows, other_id, text) for other_id in expected if other_id != text_id
        )


def assert_top_partners(actual, rows) -> None:
    lcs_lengths = compute_pairwise_lcs_lengths(rows)
    rankings = defaultdict(list)
    for row in sorted(actual, key=lambda row: row.partner_rank):
        assert (
            lcs_lengths[row.id][row.partner_id]
            == row.match_length
            == len(row.shared_text)
        )
        assert holds(rows, row.id, row.shared_text) and holds(
            rows, row.partner_id, row.shared_text
        )
        rankings[row.id].append((row.partner_rank, row.match_length))
    assert len({(row.id, row.partner_id) for row in actual}) == len(actual)
    for text_id, partner_lengths in lcs_lengths.items():
        assert rankings[text_id] == list(
            enumerate(
                sorted(filter(None, partner_lengths.values()), reverse=True)[:3], 1
            )
        )


def assert_approximate_matches(actual, rows) -> None:
    lcs_lengths = compute_pairwise_lcs_lengths(rows)
    assert sorted(row.id for row in actual) == sorted(lcs_lengths)
    for row in actual:
        best_length = max(lcs_lengths[row.id].values())
        assert best_length < 40 or 5 * row.match_length >= 4 * best_length
        assert len(row.shared_text) == row.match_length and holds(
            rows, row.id, row.shared_text
        )
        if row.match_length:
            assert row.partner_id != row.id and holds(
                rows, row.partner_id, row.shared_text
            )
        else:
            assert row.partner_id is None


def assert_probe_matches(actual, probes, rows) -> None:
    """Assert that ``actual`` has each probe's longest match, as ``(probe id, partner_id, shared_text, match_length)``."""
    expected = [
        (probe_id, max((common_length(text, gene) for _, gene in rows), default=0))
        for probe_id, text in probes
    ]
    assert sorted((probe_id, length) for probe_id, _, _, length in actual) == sorted(
        expected
    )
    for probe_id, partner_id, text, length in actual:
        assert len(text) == length and holds(probes, probe_id, text)
        assert holds(rows, partner_id, text) if length else partner_id is None


def assert_lcs_by_support(actual, rows, supports) -> None:
    def compute_max_support(length: int) -> int:
        ids_by_substring = defaultdict(set)
        for text_id, text in rows:
            for start in range(len(text) - length + 1):
                ids_by_substring[text[start : start + length]].add(text_id)
        return max(map(len, ids_by_substring.values()), default=0)

    assert sorted(support for support, _, _ in actual) == [
        support for support in supports if support <= compute_max_support(0)
    ]
    for support, text, length in actual:
        assert (
            len(text) == length
            and len({text_id for text_id, gene in rows if text in gene}) >= support
        )
        assert compute_max_support(length + 1) < support
