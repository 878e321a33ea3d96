"""Small test datasets. All data is synthetic, including the malformed lines."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from stargauge.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

NEW_YEAR = datetime(2025, 1, 1, tzinfo=timezone.utc)

# A dataset small enough to verify by hand. The global mean rating (mu) is 3.5.
MOVIES = [
    (1, "One", "Action|Comedy"),
    (2, "Two", "Drama"),
    (3, "Three", "Action|Drama"),
    (4, "Four", "Comedy|Western"),
    (5, "Five", "(no genres listed)"),
]
TRAIN = [
    (user, item, rating, None)
    for user, ratings in {
        1: {1: 5.0, 2: 3.0, 3: 4.0},
        2: {1: 4.0, 2: 2.0, 4: 3.5},
        3: {2: 4.0, 3: 4.5, 5: 2.0},
        4: {1: 3.0},
    }.items()
    for item, rating in ratings.items()
]
TEST = [
    (0, 1, 4, 4.0, None),
    (1, 1, 5, 2.5, None),
    (2, 2, 3, 3.5, None),
    (3, 3, 1, 5.0, None),
    (4, 4, 2, 2.0, None),
]

INVALID_RATING_LINES = [
    "",
    "   ",
    "user::item::rating::time",
    "1::2::3",
    "1::2::3::4::5",
    "1::2::3::",
    "::2::3::4",
    "1:::2::3::4",
    "1,2,3,4",
    "1::2::3,5::4",
    "1::2::3.::4",
    "1::2::.5::4",
    "1::2::NaN::4",
    "1::2::-1::4",
    "1::2::\N{FULLWIDTH DIGIT FOUR}::4",
    " 1::2::3::4",
    "1::2::3::4 ",
    "1::2::3::4\N{LINE SEPARATOR}",
    '"1::2::3::4',
    "1234567890123456789::2::3::4",
]

_GENRE_COMBINATIONS = [
    "Drama",
    "Drama|",
    "drama",
    "Comedy|Drama",
    "Drama|Comedy|Drama",
    " Comedy",
    "War",
    "Warrior|Techno-Thriller",
    "Thriller",
    "Épopée|\uff21|\U0001f39e",
    "(no genres listed)",
    "(no genres listed)|War",
    "a.b|`c`",
    "",
    None,
]
_TITLES = [
    "Twin",
    "Twin",
    "twin",
    "Twin ",
    "Café",
    "Cafe\u0301",
    "",
    "",
    None,
    'A "B", C\\',
]


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows as one Parquet file with the schema of the named input table."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_input_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables. Any table missing from ``tables`` is written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate all input tables with nulls, duplicates, ties, extreme IDs and unusual strings."""
    rng = random.Random(seed)
    users = [-3, 0, 2**63 - 1, *range(1, 30)]
    items = [0, -(2**63), 2**40, *range(1, 24)]
    now = int(NEW_YEAR.timestamp())

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def make_rating(new_ids: Sequence[int] = ()) -> tuple:
        item = 1 if rng.random() < 0.3 else rng.choice([*items, *new_ids])
        rating = rng.choice(
            [-1.0, -0.25, 0.0, 0.5, 2.25, 3.0, 3.0, 3.5, 4.0, 4.0, 5.0, 7.0]
        )
        ts = rng.choice(
            [-1, 0, now - 86_401, now - 86_400, now, now, now + 86_400, now * 1000]
        )
        return tuple(
            map(maybe_null, (rng.choice([*users, *new_ids]), item, rating, ts))
        )

    ratings = [make_rating() for _ in range(300)]
    ratings += [(5, 6, 4.0, now)] * 40 + rng.sample(ratings, 20)
    ratings += [
        (100, 100, 2.0, 1),
        (101, 100, 3.0, 1),
        (102, 102, 5.0, 1),
        (103, 103, None, 1),
    ]
    events = [
        (
            7 * i,
            *make_rating([200, 201]),
            NEW_YEAR + timedelta(seconds=rng.choice([0, 0.9, 1])),
        )
        for i in range(200)
    ]
    rating_strings = ["1", "2.5", "3.0", "4", "9"]
    lines = [
        f"{rng.randrange(25):03d}::{rng.randrange(15)}::{rng.choice(rating_strings)}::7"
        for _ in range(400)
    ]
    runs = [
        (1, "Vote", 0.5, NEW_YEAR),
        (2, "Vote", 0.25, NEW_YEAR),
        (3, "Vote", None, NEW_YEAR - timedelta(days=1)),
        (4, "vote", 1.0, NEW_YEAR),
        (5, "It's/gappy", 1.0, NEW_YEAR),
        (6, "", None, NEW_YEAR),
        (7, "Écho", None, NEW_YEAR),
    ]
    shared_values = [rng.uniform(1, 5) for _ in range(90)]
    invalid_values = [None, float("nan"), float("-inf")]
    predictions = [
        (run, row, shared_values[row]) for run in (1, 2, 3, 7, 99) for row in range(90)
    ]
    predictions += [(4, row, rng.uniform(1, 5)) for row in range(80)]
    predictions += [
        (5, row, invalid_values[row] if row < 3 else rng.uniform(1, 5))
        for row in range(70)
    ]
    return {
        "ratings": ratings,
        "movies": [
            (
                item,
                _TITLES[index % len(_TITLES)],
                _GENRE_COMBINATIONS[index % len(_GENRE_COMBINATIONS)],
            )
            for index, item in enumerate([*items[:-2], 100, 103, 200])
        ],
        "test_ratings": [(row, *make_rating([103, 200])) for row in range(80)],
        "validation_ratings": [(row, *make_rating([200, 300])) for row in range(80)],
        "rating_events": events + rng.sample(events, 30),
        "rating_lines": [
            (rng.choice(["a.dat", "007", "b c+%é/=.dat", "_d", ""]), line)
            for line in lines + INVALID_RATING_LINES
        ],
        "movie_lines": [
            ("movies.dat", line)
            for line in [
                f"{item}::Title {item}::{_GENRE_COMBINATIONS[item]}"
                for item in range(10)
            ]
            + [
                "",
                "id::title::genres",
                "11::A::B::Drama",
                "12::Short",
                "13::A:::Drama",
                "014",
            ]
            + ['3::"Other\ttitle::Drama', "12::Short", "::Nameless::War"]
        ],
        "model_runs": runs,
        "run_predictions": predictions + rng.sample(predictions, 50),
    }


def make_skewed_tables() -> dict[str, list[tuple]]:
    """Return the edge-case tables skewed by a hot user, a hot item, a duplicated row and null IDs."""
    skewed_rows = [(5, 6, 4.0, 0)] * 3000 + [(None, None, 3.0, 0)] * 3000
    skewed_rows += [(5, i % 50, 1.0 + i % 4, i) for i in range(3000)]
    skewed_rows += [(i % 500, 6, 2.0 + i % 3, i) for i in range(3000)]
    rows_with_ids = [(10_000 + i, *row) for i, row in enumerate(skewed_rows)]
    tables = make_edge_case_tables()
    tables["ratings"] += skewed_rows
    tables["test_ratings"] += rows_with_ids
    tables["rating_events"] += [(*row, NEW_YEAR) for row in rows_with_ids]
    return tables


def make_low_rank_ratings(
    n_users: int = 150, n_items: int = 60, seed: int = 0
) -> list[tuple]:
    """Generate shuffled ratings for all user-item pairs from two latent factors plus noise."""
    rng = np.random.default_rng(seed)
    ratings = 3 + rng.normal(size=(n_users, 2)) @ rng.normal(size=(2, n_items)) * 0.7
    ratings += rng.normal(scale=0.1, size=ratings.shape)
    rows = [
        (2**33 + user, 2**34 + item, float(r), 0)
        for (user, item), r in np.ndenumerate(ratings)
    ]
    random.Random(seed).shuffle(rows)
    return rows
