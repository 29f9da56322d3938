"""Small edge-case tables for tests. All data, including the malformed text, is synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from paysift.sources.tables import SCHEMAS

INTEGERS = [
    "",
    " ",
    "007",
    "+5",
    "-0",
    "12.7",
    "-12.7",
    "5.",
    ".5",
    "1e2",
    " 8 ",
    "\t8",
    "8\t",
    "8\x7f",
]
INTEGERS += ["٣", "x", '"4"']
INTEGERS += [
    "-999999",
    "-999999.0",
    "-5",
    "32768",
    "2147483647",
    "2147483648",
    "-2147483648",
    "9223372036854775808",
]
AMOUNTS = [
    "",
    "0",
    "0.00",
    "-0.0",
    "-3",
    "5.",
    ".5",
    "1.2E+2",
    " 63.90 ",
    "100",
    "100.50",
    "10",
    "9.99",
    "1e12",
    "1",
]
AMOUNTS += [
    "NaN",
    "Infinity",
    "-inf",
    "1e999",
    "1d",
    "2f",
    "0x1p3",
    "1_0",
    "\t4",
    "4\u00a0",
    "4\u2028",
    "n/a",
    ".",
]
TIMES = [
    "",
    "2024-03-10 02:30:00",
    "2024-03-10T02:30:00",
    " 2024-03-01 00:00:00 ",
    "2024-03-31 00:00:00",
]
TIMES += [
    "2024-03-05 24:00:00",
    "2024-02-30 10:00:00",
    "2024-03-05 10:00:60",
    "2024-3-5 10:00:00",
    "2024-03-05",
]
TIMES += [
    "2024-03-05 10:00:00Z",
    "2024-03-05 10:00:00.5",
    "1969-12-31 23:59:59",
    "0000-01-01 00:00:00",
    "05.03.2024",
]

# The data spans New York's DST gap, from 02:00 to 03:00 on March 10.
START = datetime(2024, 3, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_line(
    transaction_id=1,
    time="2024-03-01 00:00:10",
    customer=5,
    terminal=7,
    amount="42.50",
    seconds=10,
    day=0,
    scenario=0,
) -> str:
    """Build a raw transaction line. The defaults produce a valid record."""
    return ",".join(
        map(
            str,
            (
                transaction_id,
                time,
                customer,
                terminal,
                amount,
                seconds,
                day,
                int(scenario != 0),
                scenario,
            ),
        )
    )


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the named input table's schema."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(
    output_dir: Path, rows_by_table: Mapping[str, Sequence[Sequence]]
) -> str:
    """Write every input table and return the directory. Tables missing from ``rows_by_table`` are empty."""
    for table_name in SCHEMAS:
        write_rows(
            output_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(output_dir)


def write_files(output_dir: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write raw text files and return the directory."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (output_dir / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(output_dir)


def _random_amount(rng: random.Random) -> float:
    return rng.lognormvariate(3.8, 0.7)


def _generate_lines(rng: random.Random, count: int) -> list[str]:
    lines = [
        "",
        "# banner",
        ",",
        ",,,,,,,,",
        "id,time,customer,terminal,amount,s,d,f,scenario",
    ]
    for _ in range(count):
        seconds = rng.choice(
            [rng.randrange(-90_000, 3_000_000), rng.randrange(-1, 30) * 86_400]
        )
        scenario = rng.choice([0] * 9 + [1, 2, 3, -1])
        fields = make_line(
            rng.choice([rng.randrange(-70, 200), rng.randrange(65_400, 65_700)]),
            START + timedelta(seconds=seconds + rng.choice([0] * 9 + [3600])),
            rng.randrange(6),
            rng.randrange(4),
            f"{_random_amount(rng):.{rng.choice([0, 2])}f}",
            seconds,
            seconds // 86_400 - (rng.random() < 0.1),
            scenario,
        ).split(",")
        for i in range(len(fields)):
            if rng.random() < 0.12:
                fields[i] = rng.choice({1: TIMES, 4: AMOUNTS}.get(i, INTEGERS))
        n_fields = rng.choice([9] * 20 + list(range(1, 11)))
        lines += [",".join([*fields, "extra"][:n_fields])] * rng.choice([1, 1, 2])
    return lines


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.05 else value


def generate_payments(count: int = 2_600, seed: int = 1) -> list[tuple]:
    """Generate payments on or near a coarse time grid, so that ties and gaps exactly at a threshold are common."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        time = START + timedelta(
            days=rng.choice([0, 1, 2, 7, 8, 9, 9, 16, 23, 30, 31, 38, 39, 45, 70]),
            hours=rng.choice([0, 2, 23]),
            minutes=rng.choice([0, 10, 20, 30, 50]),
            microseconds=rng.choice([0, 0, 0, 1, -1]),
        )
        delay = rng.choice([-5, 0, 1, 1, 1, 86_400, 86_401, 2_000_000])
        terminal = rng.choice([0, 0, 0, 1, 2, 3, rng.randrange(4, 60)])
        fraud_rate = 0.2 if terminal else 0.02
        row = (
            _maybe_null(rng, rng.randrange(-5, count) * rng.choice([1, 1, 1, 2**24])),
            _maybe_null(rng, time),
            rng.choice([1] * 12 + [-7, 0, rng.randrange(2, 90), rng.randrange(2, 90)]),
            _maybe_null(rng, terminal),
            rng.choice(
                [0.0, -4.0, 50.0, 250_000.0]
                + [round(_random_amount(rng), 2) for _ in range(20)]
            ),
            _maybe_null(rng, rng.randrange(3)),
            _maybe_null(
                rng,
                rng.choice([1, 2, 3] if rng.random() < fraud_rate else [0, 0, 0, -1]),
            ),
            time + timedelta(seconds=delay),
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    burst_start = START + timedelta(days=2, hours=5)
    return rows + [
        (None, burst_start + timedelta(microseconds=i), 0, 0, 1.0, 0, 0, burst_start)
        for i in range(count // 6)
    ]


def generate_scores(payments: Sequence[tuple], seed: int = 2) -> list[tuple]:
    """Generate scores that arrive early, on time, exactly at the deadline or just after it."""
    rng = random.Random(seed)
    rows = [(-99, "unmatched", START, 0.9)]
    for payment in payments:
        for _ in range(rng.choice([0, 1, 1, 3]) if payment[0] is not None else 0):
            lag = timedelta(
                microseconds=rng.choice([-1, 0, 999, 1_500_000, 60_000_000, 60_000_001])
            )
            model = rng.choice(["sharp", "sharp", "Sharp"])
            fraud_boost = 0.5 if model == "sharp" and (payment[6] or 0) > 0 else 0.0
            rows.append(
                (
                    payment[0],
                    model,
                    payment[7] + lag,
                    _maybe_null(rng, fraud_boost + rng.randrange(11) / 20),
                )
            )
    return rows


def _generate_snapshots(rng: random.Random) -> list[tuple]:
    versions = [row[:7] for row in generate_payments(12)]
    runs_by_file = {"a.txt": [0, 1, 2, 4], "b.txt": [1, 3], "c.txt": [2]}
    return [
        (START + timedelta(hours=5 * run), name, *rng.choice(versions))
        for name, runs in runs_by_file.items()
        for run in runs
        for _ in range(15)
    ]


def _generate_objects(rng: random.Random) -> list[tuple]:
    folders = [
        f"{run}_{stem}"
        for run in ("r1", "r2", "R3", "é")
        for stem in ("2024-03-01", "2024-03-31", "a_b")
    ]
    folders += ["_2024-03-01", "r1_", "plain", "r4_two\nlines"]
    names = [
        "",
        "_SUCCESS",
        "a.parquet",
        ".parquet",
        "b.PARQUET",
        "x/_SUCCESS",
        "_temporary/0/a.parquet",
        "x/",
    ]
    keys = [
        f"processed_data/{folder}/{name}"
        for folder in folders
        for name in names
        if rng.random() < 0.6
    ]
    keys += [
        "processed_data/",
        "processed_data/r1_loose",
        "processedXdata/r1_a/_SUCCESS",
        "Processed_data/r1_a/a",
    ]
    return [
        (
            key,
            store,
            rng.choice([0, 5, 5, 5]),
            START,
            rng.choice([None, "aa", "aa", "AA"]),
        )
        for key in keys
        for store in ("cluster", "published", "archive")
        if rng.random() < 0.85
    ]


def tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(0)
    files = {
        "2024-03-01.txt": _generate_lines(rng, 700),
        "2024-03-31.txt": _generate_lines(rng, 150),
        "2024-04-30.txt": ["# only a banner", ""],
        "2024-05-30.txt": [make_line(amount="n/a"), make_line(terminal="")],
        "2024-06-29.txt": [make_line()],
        "2024-07-29.txt": [make_line(i, amount="0.1") for i in range(30)],
    }
    resent_files = {
        ("2024-03-01.txt", 1): _generate_lines(rng, 60),
        ("2024-03-01.txt", 2): _generate_lines(rng, 60),
        ("2024-03-31.txt", 1): _generate_lines(rng, 60),
        ("2024-03-31.txt", 3): ["ERROR export failed"],
        ("2024-08-28.txt", 2): _generate_lines(rng, 60),
    }
    manifest_dates = [
        "2024-03-31",
        "2024-04-30",
        "2024-05-30",
        "2024-03-01",
        "2024-06-29",
        "2025-01-01",
    ]
    payments = generate_payments()
    return {
        "tx_lines": [(name, line) for name, lines in files.items() for line in lines],
        "tx_files": [
            (f"{day}.txt", 7 * i) for i, day in enumerate(manifest_dates, start=1)
        ],
        "tx_resent_lines": [
            (name, START + timedelta(days=day), line)
            for (name, day), lines in resent_files.items()
            for line in lines
        ],
        "payments": payments,
        "tx_scores": generate_scores(payments),
        "tx_snapshots": _generate_snapshots(rng),
        "store_objects": _generate_objects(rng),
    }
