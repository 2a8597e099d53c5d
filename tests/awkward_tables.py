"""Build small edge-case and empty test datasets. All values, including the corrupt text, are synthetic."""

from __future__ import annotations

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.sources.tables import SCHEMAS

TABLE_SCHEMAS = {
    **{name: schema for name, schema in SCHEMAS.items() if name != "model_settings"},
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
    "part": "p_partkey bigint, p_name string",
}
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
EDGE_CASE_TEXTS = [
    *(
        " ",
        " a",
        "a ",
        "A",
        "a",
        "10",
        "9",
        "NULL",
        "null",
        "NaN",
        "#note",
        "a,b",
        ",",
        "a|b",
        "\t",
        "a\\",
        "\\N",
    ),
    *('"', '""', '"""', 'say "hi", twice', '"a"', '\\"'),
    *("a\nb", "a\r\nb", "a\rb", "\r", "\n", "\r\n", "a\0b", "x" * 5000),
    *(
        "\N{LATIN SMALL LETTER E WITH ACUTE}",
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{LINE SEPARATOR}",
        "\N{MUSICAL NOTE}",
    ),
    *("\N{FULLWIDTH TILDE}", f"{BYTE_ORDER_MARK}a", "song_id", "name", "msno"),
]
EDGE_CASE_NUMBERS = [
    *(
        "3",
        "3.0",
        "3.",
        "+3",
        "-0",
        "-0.0",
        "0e5",
        "0.0e-3",
        "30e-1",
        ".3E1",
        "1.2E1",
        " 4.0 ",
        "0.5",
        "12.5",
        "1e-3",
    ),
    *(
        "-1",
        "2147483647",
        "2147483648",
        "2.147483647E9",
        "1e30",
        "1e999",
        "NaN",
        "Infinity",
        "inf",
        "1,0",
        "1_0",
    ),
    *(
        "0x10",
        "1d",
        "2f",
        "1 2",
        "\t1",
        "1\n",
        ".",
        "e1",
        "1e",
        "--1",
        "",
        " ",
        "obs",
        None,
    ),
]
EDGE_CASE_LINES = [
    *(
        None,
        "",
        "\r",
        ",",
        ",,",
        ",,,",
        'a,"b,1',
        'a,b"c,1',
        '"a"b,c,1',
        '"a" ,b,1',
        ' "a",b,1',
        '"",b,1',
        '"""",b,1',
    ),
    *(
        "a,b,1\r\r",
        'a,b,"1"\r',
        "a,b, 1",
        "a,b,1.0",
        "a,b,",
        ",b,1",
        "a\\,b\\,0",
        '"a\\",b,0',
        '"a""b,""",c,1',
        "a,b",
    ),
    *(
        "a,",
        ",b",
        'a,""',
        'a,"x\ry"',
        f"{BYTE_ORDER_MARK}a,b,1",
        'a,"' + 'x"",' * 3000 + '",1',
        "a," * 3000,
    ),
]
START_TIME = datetime.datetime(2030, 1, 1)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet; tables missing from ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    users = [f"u{i}" for i in range(60)] + EDGE_CASE_TEXTS
    songs = [f"s{i}" for i in range(90)] + EDGE_CASE_TEXTS

    def sample_id(ids: list) -> str | None:
        return (
            rng.choice([None, ""])
            if rng.random() < 0.04
            else ids[int(len(ids) * rng.random() ** 1.5)]
        )

    def sample_timestamp(first_day: int) -> datetime.datetime | None:
        offset = datetime.timedelta(
            days=first_day,
            hours=6 * rng.randrange(16),
            microseconds=rng.choice([0, 0, 1]),
        )
        return None if rng.random() < 0.05 else START_TIME + offset

    def make_listens(
        size: int, first_day: int, users: list[str], songs: list[str]
    ) -> list[tuple]:
        pairs = [(sample_id(users), sample_id(songs)) for _ in range(size)]
        pairs += [("venue", song) for song in songs] + [
            (f"twin{i}", "s0") for i in range(45)
        ]
        plays = [
            (
                *pair,
                None,
                rng.choice([0, 0, 1, 1, 1, None, 9, 2**31 - 1]),
                sample_timestamp(first_day),
                day.date(),
            )
            for pair in pairs
            for day in [
                START_TIME + datetime.timedelta(days=first_day + rng.randrange(5))
            ]
        ]
        return plays + plays[::20]

    def make_factor_rows(ids: list[str]) -> list[tuple]:
        shared = [rng.gauss(0, 1) for _ in range(10)]
        edge_cases = [None, [], [0.0] * 10, shared[:9], [*shared, 1.0]]
        edge_cases += [
            [*shared[:9], last] for last in (None, float("nan"), float("-inf"))
        ]

        def sample_features() -> list | None:
            return rng.choices(
                [
                    rng.choice(edge_cases),
                    shared,
                    [rng.gauss(0, 0.4) for _ in range(10)],
                ],
                [2, 3, 5],
            )[0]

        return [
            (3 * index, name, sample_features())
            for index, name in enumerate([*ids[:-5], "", "retired"])
        ]

    def make_csv_lines(headers: list[str | None], num_columns: int) -> list[tuple]:
        lines = []
        for file_id, header in enumerate(headers):
            valid = [
                ",".join(
                    [f"s{rng.randrange(120)}", f"n{rng.randrange(3)}", "1"][
                        :num_columns
                    ]
                )
                for _ in range(20)
            ]
            lines += [
                (file_id, line_no, line)
                for line_no, line in enumerate(
                    [header, *EDGE_CASE_LINES, header, *valid], 1
                )
            ]
        return [*lines, (99, 2, "a,b,1"), (0, 0, "a,b,1")]

    lengths = [None, None, -1, 0, 1, 3, 40, 1500, 2**31 - 1]
    models = ["als", "als", "user_cf", "item_cf", "ALS", " item_cf", None]
    requests = [
        (
            request_id,
            sample_id([*users, "venue", "stranger"]),
            rng.choice(models),
            *rng.choices(lengths, k=2),
            sample_timestamp(5),
        )
        for request_id in range(300)
    ]
    cells = [
        (
            f"{rng.randrange(40)}.0",
            str(rng.randrange(40)),
            rng.choice(["0", "1", "2.5"]),
        )
        for _ in range(300)
    ]
    cells += [
        cell
        for text in EDGE_CASE_NUMBERS
        for cell in ((text, "3", "1"), ("6", text, "2"), ("99", "9", text))
    ]
    return {
        "listens": make_listens(4000, 0, users, songs),
        "new_listens": make_listens(1500, 5, [*users, "newcomer"], [*songs, "debut"]),
        "song_catalog": [
            (sample_id(songs), rng.choice([None, "", *EDGE_CASE_TEXTS]))
            for _ in range(400)
        ]
        + [("song_id", "name")],
        "listen_lines": make_csv_lines(
            [
                *(
                    "msno,song_id,target",
                    f'{BYTE_ORDER_MARK}"song_id","msno","target"\r',
                    "msno,song_id",
                    None,
                    "",
                ),
                *(
                    'msno,"song_id,target',
                    "msno, song_id,target",
                    "msno,song_id,target,msno",
                    "msno,song_id,,target",
                ),
            ],
            num_columns=3,
        ),
        "catalog_lines": make_csv_lines(
            [
                "song_id,name",
                f"{BYTE_ORDER_MARK}song_id,name\r",
                "song_id,name,name",
                "name",
            ],
            num_columns=2,
        ),
        "staged_cells": cells,
        "model_users": make_factor_rows(["venue", *users]),
        "model_songs": make_factor_rows(songs),
        "rec_requests": requests + requests[::10],
        "eval_panel": [(draw, sample_id([*users, "stranger"])) for draw in range(200)],
        "orders": [(key, rng.choice([None, *range(30)])) for key in range(300)],
        "lineitem": [
            (rng.randrange(320), rng.choice([None, *range(60)])) for _ in range(3000)
        ],
        "part": [(key, rng.choice([None, "", "bolt"])) for key in range(55)],
    }
