"""Small test tables of edge cases and malformed rows. All data is synthetic."""

import math
import random
from datetime import datetime, timedelta

TEXTS = [
    None,
    "",
    " ",
    "Orveth",
    "Kaluna",
    "kaluna ",
    'say "hi"',
    "a,b;c",
    "ends\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
]
TEXTS += ["#note", "NULL", "é", "e\u0301", "\U0001f600", "\uffff", "\t"]
NUMBERS = [
    None,
    "",
    "4",
    "07",
    "+4",
    "-3",
    " 5",
    "4.0",
    "IV",
    "3",
    "2147483647",
    "2147483648",
    "٤",
    "6\n",
]
STUDENT_IDS = [None, "", "1", "01", " 1", "2", "3", "9", "10", "x"]
COURSE_IDS = [None, "", "KV-1", "kv-1", "KV-1 ", "KV-2", "KV-3", "it's", "a,b"]
FILE_NAMES = [
    "a.csv",
    "_hidden",
    ".dot",
    "größe 1+1%20.txt",
    "a=b[1]{2}*?",
    "../up",
    "plain.gz",
    "1~a.csv",
    "c:d",
]


def _make_delimited_line(
    rng: random.Random, separator: str, *field_choices: list[str]
) -> str:
    fields = [rng.choice(values) for values in field_choices]
    fields = rng.choice(
        [fields] * 8
        + [fields[:-1], [*fields, ""], [*fields, "extra"], [], ["  "], ["\t"]]
    )
    quoted_fields = (
        '"' + field.replace("\\", "\\\\").replace('"', '\\"') + '"' for field in fields
    )
    return separator.join(
        quoted if separator in field or '"' in field or rng.random() < 0.3 else field
        for field, quoted in zip(fields, quoted_fields)
    )


def _make_staff_lines(rng: random.Random) -> list[tuple]:
    words = ["", " Ann", 'A "B"', "x,y", "back\\slash", "ends\\", "Ψ"]
    ages = [
        "",
        "41",
        "+29",
        "052",
        "41.0",
        " 7",
        "n/a",
        "99999999999",
        "99999999999999999999",
    ]
    salaries = ["", "1000", "6.25E4", "NaN", "-1.5", ".5", "48k", "5d", "Infinity"]
    rows = []
    for file_index, file_name in enumerate(FILE_NAMES):
        header = rng.choice(
            ["Name,Age,Salary,Company", '"Name","Age","Salary","Company"']
        )
        lines = [
            _make_delimited_line(
                rng,
                ",",
                words,
                ages[: file_index + 1],
                salaries[: file_index + 1],
                words,
            )
            for _ in range(8 * file_index)
        ]
        rows += [
            (file_name, line_no, line)
            for line_no, line in enumerate(
                [header, *lines, *[header] * (file_index == 5)], 1
            )
        ]
    return rows


def _make_export_tables(rng: random.Random) -> dict[str, list[tuple]]:
    keys = [str(number) for number in range(30)]
    notes = ["", " ", "01", "A", " a", "x; see memo", 'q"q', "b\\", "É", "é", "00"]
    headers = [
        '"id";"note"',
        "kind;target;note;note",
        "only;a header",
        'a.b;;"größe"',
        *["id"] * 5,
    ]
    contents = [
        [f"{key};" for key in keys],
        [f"key;{key};x" for key in keys[:12]]
        + [
            _make_delimited_line(rng, ";", ["other", ""], notes, notes, notes)
            for _ in range(80)
        ],
        [],
        [_make_delimited_line(rng, ";", keys[:4], [""], notes) for _ in range(30)]
        + [headers[3]],
        *(
            [
                _make_delimited_line(rng, ";", keys[:size] + notes[:size])
                for _ in range(12)
            ]
            for size in range(1, 6)
        ),
    ]
    lines = [
        (name, line_no, line)
        for name, content in zip(FILE_NAMES, contents)
        for line_no, line in enumerate(content, 2)
    ]
    lines += [("unlisted.csv", line_no, "1") for line_no in (2, 3)]
    return {"export_files": list(zip(FILE_NAMES, headers)), "export_lines": lines}


def _make_genes(rng: random.Random) -> list[tuple]:
    segments = [
        "".join(rng.choices("ACGT", k=length)) for length in (19, 20, 39, 40, 41, 90)
    ]
    segments += ["N" * 60, "é\U0001d6d9G" * 15, "acgt", ' ,"\\', "GC" * 25]
    genes = ["".join(rng.choices(segments, k=rng.randint(0, 2))) for _ in range(50)] + [
        None
    ]
    return [
        (
            rng.choice([*STUDENT_IDS, *map(str, range(20, 60))]),
            rng.choice(TEXTS),
            "0",
            gene,
        )
        for gene in genes
    ]


def _make_points(rng: random.Random) -> list[tuple]:
    def make_features(label: float | None) -> list | None:
        values = [
            rng.choice([-1.0, 0.0, -0.0, 2.0]),
            7.0,
            rng.choice([20.0, 30.0, 55.0 if label is None else 40.0]),
        ]
        values += [rng.choice([0.5, 40.0, rng.uniform(-1, 80)]) for _ in range(13)]
        malformed = [
            None,
            [],
            values[:5],
            [*values, 1.0],
            *([*values[:15], invalid] for invalid in (None, math.nan, math.inf)),
        ]
        return rng.choice([values] * 20 + malformed)

    labels = rng.choices(
        [0.0, 1.0, 2.0] * 3 + [None, None, -1.0, 0.5, 100.0, math.nan], k=300
    )
    return [
        (point_id, label, make_features(label)) for point_id, label in enumerate(labels)
    ]


def build_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)

    def make_rows(num_rows: int, *column_choices: list) -> list[tuple]:
        rows = [tuple(map(rng.choice, column_choices)) for _ in range(num_rows)]
        return rows + rows[:5] + [(None,) * len(column_choices)]

    timestamps = [None] + [
        datetime(2024, 1, 31, 23, 59) + timedelta(hours=hours)
        for hours in (0, 1, 24, 25, 900)
    ]
    salaries = [None, math.nan, 0.0, -1.0, 500.0, 500.0, 1e7, 123.45]
    people = [
        None,
        {"name": None, "surname": None, "age": None},
        {"name": " ", "surname": "", "age": 3},
    ]
    pets = [None, {"name": None, "age": None}, {"name": "", "age": -1}]
    libsvm = [
        "1 1:0.5 3:2",
        " 0  2:1 ",
        "1.0",
        "",
        "  # note",
        "1 0:1",
        "1 2:1 1:1",
        "1 1:1 1:2",
        "1 3:",
        "? 1:1",
    ]
    libsvm += [
        "-2.5 +4:0 007:1e-2",
        "1 1:NaN",
        "1 1:1e999",
        "1 99999999999:1",
        "1\t1:1",
        "0 2147483647:1",
        "1 1:5d",
    ]
    return {
        "employees": make_rows(
            300,
            TEXTS,
            [None, -1, 40, 96, 2**31 - 1],
            salaries,
            [*TEXTS, "Quorvane Works"],
        ),
        "employee_lines": _make_staff_lines(rng),
        "pet_owners": [
            (row_id, *row) for row_id, row in enumerate(make_rows(20, people, pets))
        ],
        "students": make_rows(60, STUDENT_IDS[:-1], TEXTS, NUMBERS, TEXTS[:6]),
        "courses": make_rows(
            14, COURSE_IDS[:-1], [*TEXTS, "long " * 10_000], TEXTS[:7], TEXTS[:6]
        ),
        "enrollments": make_rows(
            150, STUDENT_IDS, COURSE_IDS, NUMBERS, timestamps, timestamps
        ),
        "student_genes": _make_genes(rng),
        "libsvm_lines": list(enumerate(libsvm)),
        "labeled_points": _make_points(rng),
        **_make_export_tables(rng),
    }
