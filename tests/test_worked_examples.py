"""Test jobs against hand-computed results on small synthetic tables."""

import pytest

from crosscut.plans import profiling, staff, trees
from tests.helpers import to_multiset, write_tables

NUMBERS = [str(number) for number in range(10, 20)]

# "link" references the first ten keys where "kind" is k and has one orphan. "tag" matches "label" after normalization.
FILES = {
    "keys": ["id;label", *(f"{number};a" for number in NUMBERS), "20;b"],
    "links": ["kind;link;tag", *(f"k;{number}; A" for number in NUMBERS), "x;99;"],
    "few": ["id;copy;one", "10;11;10", "11;10;10"],
}
KEYS = ("keys", 1)
LINK = ("links", 2)
FEW = ("few", 1)
COPY = ("few", 2)
ONE = ("few", 3)
EXACT_INDS = [
    (dep, ref)
    for dep in (FEW, COPY, ONE)
    for ref in (FEW, COPY, KEYS, LINK)
    if dep != ref
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, small_dir):
    def make_point(point_id: int, label: float | None, category: float) -> tuple:
        return point_id, label, [category, *[float(point_id)] * 15]

    staff_lines = [
        "Name,Age,Salary,Company",
        "Ada,1,2,A",
        "Bo,x,2,A",
        "Al,1.0,y,A",
        "Cy,1,48k,A",
        "Di,1",
        " ",
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        small_dir,
        export_files=[(name, lines[0]) for name, lines in FILES.items()],
        export_lines=[
            (name, *numbered_line)
            for name, lines in FILES.items()
            for numbered_line in enumerate(lines[1:], 2)
        ],
        employee_lines=[
            ("a.csv", *numbered_line) for numbered_line in enumerate(staff_lines, 1)
        ],
        labeled_points=[
            *map(
                make_point,
                range(7),
                [0.0] * 5 + [None] * 2,
                [-1.0, 0.0, 5.0, 5.0, 0.0, 5.0, 7.0],
            )
        ],
    )


def test_partial_dependencies(spark, data_dir):
    exact_inds = [
        (*dep, *ref, *[1 if dep == ONE else 2] * 2, 1.0) for dep, ref in EXACT_INDS
    ]
    partial_inds = [(*KEYS, *LINK, 11, 10, 10 / 11), (*LINK, *KEYS, 11, 10, 10 / 11)]
    assert to_multiset(profiling.ind_partial(spark, data_dir)) == to_multiset(
        exact_inds + partial_inds
    )


def test_counterexamples(spark, data_dir):
    expected = [(*KEYS, *LINK, "20", 1), (*LINK, *KEYS, "99", 1)]
    assert to_multiset(profiling.ind_counterexamples(spark, data_dir)) == to_multiset(
        expected
    )


def test_normalized_dependencies(spark, data_dir):
    expected = [
        *((*dep, *ref, True) for dep, ref in EXACT_INDS),
        ("links", 3, "keys", 2, False),
    ]
    assert to_multiset(profiling.ind_normalized(spark, data_dir)) == to_multiset(
        expected
    )


def test_conditional_dependencies(spark, data_dir):
    expected = [(*LINK, 1, "k", *KEYS, 10), (*KEYS, 2, "a", *LINK, 10)]
    assert to_multiset(profiling.ind_conditional(spark, data_dir)) == to_multiset(
        expected
    )


def test_minimal_cover(spark, data_dir):
    expected = [
        (*COPY, *FEW, "equal"),
        (*ONE, *FEW, "within"),
        (*FEW, *KEYS, "within"),
        (*FEW, *LINK, "within"),
    ]
    assert to_multiset(profiling.ind_minimal_cover(spark, data_dir)) == to_multiset(
        expected
    )


def test_foreign_key_candidates(spark, data_dir):
    top_ranked = [
        (*FEW, *COPY, 1.0, 1),
        (*COPY, *FEW, 1.0, 1),
        (*ONE, *FEW, 0.5, 1),
        (*ONE, *COPY, 0.5, 1),
    ]
    lower_ranked = [
        (*dep, *ref, 2 / 11, 2) for dep in (FEW, COPY) for ref in (KEYS, LINK)
    ]
    lower_ranked += [(*ONE, *ref, 1 / 11, 3) for ref in (KEYS, LINK)]
    assert to_multiset(
        profiling.foreign_key_candidates(spark, data_dir)
    ) == to_multiset(top_ranked + lower_ranked)


def test_column_profile(spark, data_dir):
    assert to_multiset(
        profiling.column_profile(spark, data_dir).filter("file_name = 'links'")
    ) == to_multiset(
        [
            ("links", 1, "kind", 11, 0, 2, "k", "x", 1, False),
            ("links", 2, "link", 11, 0, 11, "10", "99", 2, True),
            ("links", 3, "tag", 10, 1, 1, " A", " A", 2, False),
        ]
    )


def test_rejections(spark, data_dir):
    rejections = [("invalid age", 2, "Al,1.0,y,A"), ("invalid salary", 1, "Cy,1,48k,A")]
    rejections += [("wrong number of fields", 1, "Di,1")]
    assert to_multiset(staff.employee_rejections(spark, data_dir)) == to_multiset(
        ("a.csv", *rejection) for rejection in rejections
    )


def test_category_indexing_puts_zero_first(spark, data_dir):
    indexed = [
        (point_id, 0, True, index)
        for point_id, index in enumerate([1.0, 0.0, 2.0, 2.0, 0.0])
    ]
    unchanged = [
        (point_id, slot, False, float(point_id))
        for point_id in range(5)
        for slot in range(1, 16)
    ]
    assert to_multiset(trees.feature_index(spark, data_dir)) == to_multiset(
        indexed + unchanged
    )


def test_unseen_category_gets_next_index(spark, data_dir):
    assert to_multiset(trees.feature_index_new_rows(spark, data_dir)) == to_multiset(
        [(5, 0, 2, False), (6, 0, 3, True)]
    )
