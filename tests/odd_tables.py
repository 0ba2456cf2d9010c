"""Generate the lending tables with edge-case values. All rows are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loanloom.layout import OVERDUE_FLAGS
from loanloom.queries.shared_sql import ORDINAL_ATTRIBUTES

POOLED = 7
CLIENT_IDS = [-3, 0, 2**40 + 1, 2**62, *range(100, 140)]
APPLICANT_IDS = list(range(500, 520))
VALUES_BY_ATTRIBUTE = {
    **dict.fromkeys(ORDINAL_ATTRIBUTES, (-1, 2, 10, None)),
    "pre_loans_total_overdue": (0, 0, 1, None),
    **dict.fromkeys(OVERDUE_FLAGS, (0, 0, 0, 1, 1, 1, 1, 1, 1, 1, 2, None)),
    **{f"enc_paym_{month}": (0, 0, 1, 4, None, None) for month in range(4)},
    "loan_status": (1, 3),
    "holder_role": (0, 5, None),
}
CHANNELS = (
    "web",
    "Web",
    "web ",
    "",
    "É",
    "é",
    "a.b`c",
    "it's, \\${x}",
    "w" * 2100,
    None,
)
# Deliberately malformed label lines.
MALFORMED_LINES = (
    *(
        "",
        " \t\r",
        "id,flag",
        "\ufeff100,1",
        "100;1",
        "100,1,",
        "100",
        ",1",
        "100,",
        "100,2",
        "100,NA",
        "-3,1",
    ),
    *(
        '"100","1.0"\r',
        " 0101 ,\t0.0 ",
        '" 102",1',
        '",1',
        '""103"",1',
        '"104,1"',
        "١٠٥,1",
        "106\n,1",
        "107,1\n",
    ),
    *("9" * 18 + ",1", "9" * 19 + ",1", "\xa0108,1"),
)
SCORES = (0.0, 1.0, 0.5, 0.5, 0.3, 0.7, 1e-300, -0.1, 1.5, nan, inf, None)
START_TIME = datetime(2024, 3, 30, 23, 30)


def write_edge_case_tables(output_dir: Path) -> str:
    """Write all nine tables to ``output_dir`` as Parquet and return its path."""
    rng = random.Random(11)
    tables = {
        "loan_history": _generate_loan_history(rng),
        "applicant_history": _generate_applicant_history(rng),
        "default_labels": _labels(rng),
        "loan_feed": _generate_update_feed(rng),
        "label_lines": _generate_label_lines(rng),
        "application_facts": _generate_facts(rng),
        "saved_models": _generate_models(),
        "score_log": _generate_scores(rng),
        "training_log": _generate_training_log(rng),
    }
    for name, table in tables.items():
        shuffled = table.take(rng.sample(range(table.num_rows), table.num_rows))
        pq.write_table(shuffled, output_dir / f"{name}.parquet")
    return str(output_dir)


def _build_table(rows: Sequence[dict], **column_types: pa.DataType) -> pa.Table:
    """Build an Arrow table whose columns are int64 unless overridden in ``column_types``."""
    return pa.Table.from_pylist(
        rows,
        pa.schema([(name, column_types.get(name, pa.int64())) for name in rows[0]]),
    )


def _generate_loan(
    rng: random.Random,
    client_id: int | None,
    loan_number: int | None,
    **overrides: object,
) -> dict:
    return (
        {"id": client_id, "rn": loan_number}
        | {name: rng.choice(values) for name, values in VALUES_BY_ATTRIBUTE.items()}
        | overrides
    )


def _generate_loan_history(rng: random.Random) -> pa.Table:
    loans = [
        _generate_loan(rng, client_id, rng.choice([1, 2, 3, 5, 6, 11, None]))
        for client_id in CLIENT_IDS
        for _ in range(3)
    ]
    loans += [_generate_loan(rng, POOLED, loan_number) for loan_number in range(1, 140)]
    loans += [
        _generate_loan(rng, POOLED, 4_000_000_000),
        _generate_loan(rng, POOLED, 2, loan_status=77, holder_role=78),
    ]
    loans += [
        _generate_loan(rng, 141, None),
        _generate_loan(rng, 142, 0),
        _generate_loan(rng, 143, -2),
        _generate_loan(rng, 143, 2),
        _generate_loan(rng, 144, -1),
    ]
    loans += [
        _generate_loan(rng, 145, 1, **dict.fromkeys(VALUES_BY_ATTRIBUTE)),
        _generate_loan(rng, None, 1, loan_status=99),
    ]
    loans += [_generate_loan(rng, None, None)] * 30 + [_generate_loan(rng, 146, 1)] * 40
    return _build_table([loan | {"shard": rng.choice([0, 2, 10])} for loan in loans])


def _generate_applicant_history(rng: random.Random) -> pa.Table:
    client_ids = [None, *APPLICANT_IDS * 3, *[APPLICANT_IDS[0]] * 60]
    loans = [
        _generate_loan(
            rng,
            client_id,
            rng.choice([0, 1, 2, 9, None]),
            loan_status=rng.choice([1, 50, 99]),
        )
        | {"channel": rng.choice(CHANNELS)}
        for client_id in client_ids
    ]
    table = _build_table(
        loans,
        rn=pa.int32(),
        channel=pa.string(),
        **dict.fromkeys(VALUES_BY_ATTRIBUTE, pa.int16()),
    )
    return table.select(
        [name for name in reversed(table.column_names) if name != "holder_role"]
    )


def _labels(rng: random.Random) -> pa.Table:
    labels = [
        (client_id, rng.choice([0, 0, 1]))
        for client_id in [POOLED, 999, *CLIENT_IDS[:-4], *range(141, 147)]
    ]
    labels += [
        (None, 1),
        (139, None),
        (138, 2),
        (100, 0),
        (100, 1),
        (101, -1),
        *[(102, 1)] * 30,
    ]
    return _build_table(
        [{"id": client_id, "flag": flag} for client_id, flag in labels], flag=pa.int8()
    )


def _generate_update_feed(rng: random.Random) -> pa.Table:
    keys = [
        (rng.choice([POOLED, 100, 101, 900, None]), rng.choice([1, 2, 3, 11, None]))
        for _ in range(70)
    ]
    events = [(key, rng.choice([True, False, False, None])) for key in keys]
    events += [((146, 1), True), ((POOLED, 4_000_000_000), True), ((901, 1), True)]
    updates = []
    for update_id, (key, withdrawn) in enumerate(events):
        reported_at = START_TIME + timedelta(days=rng.randrange(3))
        message = {
            "update_id": update_id,
            "reported_at": rng.choice([reported_at, reported_at, reported_at, None]),
            "received_at": reported_at
            + timedelta(hours=rng.choice([-2, 24, 900]), microseconds=rng.randrange(2)),
            "withdrawn": withdrawn,
        }
        updates += [
            message
            | _generate_loan(rng, *key, loan_status=rng.choice([1, 60, 99, None]))
        ] * rng.choice([1, 1, 3])
    return _build_table(
        updates,
        reported_at=pa.timestamp("us"),
        received_at=pa.timestamp("us"),
        withdrawn=pa.bool_(),
    )


def _generate_label_lines(rng: random.Random) -> pa.Table:
    valid_lines = [
        f"{rng.choice([*range(100, 110), *APPLICANT_IDS])},{rng.randrange(2)}"
        for _ in range(80)
    ]
    lines = [
        {
            "line_id": 1000 - i,
            "file_name": f"file {i % 3}.csv",
            "delivered_at": START_TIME + timedelta(days=min(i % 3, 1)),
            "line_no": i // 3 + 1,
            "line_text": text,
        }
        for i, text in enumerate([*valid_lines, *MALFORMED_LINES])
    ]
    string_type = pa.string()
    return _build_table(
        lines,
        file_name=string_type,
        delivered_at=pa.timestamp("us"),
        line_no=pa.int32(),
        line_text=string_type,
    )


def _generate_facts(rng: random.Random) -> pa.Table:
    integer_values = {
        "to_255": (0, 9, 255),
        "to_300": (9, 300, None),
        "to_65536": (0, 65536),
        "to_2_32": (0, 2**32 - 1),
        "over_2_32": (0, 2**32),
        "from_128": (-128, 127),
        "from_200": (-200, 5),
        "from_32768": (-32768, 32767),
        "from_2_31": (-(2**31), 0),
        "constant": (3,),
    }
    float_values = {
        "whole doubles": (0.0, 200.0, nan, None),
        "tiny.fraction": (0.0, 1e-5, 0.5),
        "just_over": (1.0, 32767.5),
        "infinite": (1.5, inf, -inf, nan),
        "huge": (1e30, 2.0),
        "empty": (None, nan),
    }
    rows = [
        {"id": 2**35 + i}
        | {
            name: rng.choice(values)
            for name, values in (integer_values | float_values).items()
        }
        | {"flag": rng.choice([0, 0, 0, 0, 1, 1, 2, None])}
        for i in range(120)
    ]
    return _build_table(
        rows, flag=pa.int8(), **dict.fromkeys(float_values, pa.float64())
    )


def _generate_models() -> pa.Table:
    versions = [("a", 2), ("a", 1), ("a", 2), ("A", 1), ("A", 2), ("a ", 1), ("a ", 3)]
    rows = [
        {
            "model_id": model_id,
            "name": name,
            "version": version,
            "created_at": START_TIME,
        }
        for model_id, (name, version) in enumerate(versions, start=1)
    ]
    return _build_table(
        rows, name=pa.string(), version=pa.int32(), created_at=pa.timestamp("us")
    )


def _generate_scores(rng: random.Random) -> pa.Table:
    client_ids = [*CLIENT_IDS, *[POOLED] * 20, None, None]
    predictions = [(rng.choice(client_ids), 1, rng.random()) for _ in range(300)]
    predictions += [(rng.choice(client_ids), 2, rng.choice(SCORES)) for _ in range(250)]
    predictions += [
        (rng.choice(client_ids), 3, 0.2 + rng.random() * 1e-7) for _ in range(150)
    ]
    predictions += [(rng.choice(client_ids), 4, 0.5) for _ in range(150)]
    predictions += [(102, 5, 0.4), (102, 5, 0.6), (100, 6, nan), (998, 99, 0.1)]
    timestamps = [START_TIME + timedelta(days=days) for days in (0, 1, 2, 40)]
    rows = [
        {
            "id": client_id,
            "model_id": model_id,
            "scored_at": rng.choice(timestamps),
            "score": score,
        }
        for client_id, model_id, score in predictions
    ]
    return _build_table(
        rows + rows[:20], scored_at=pa.timestamp("us"), score=pa.float64()
    )


def _generate_training_log(rng: random.Random) -> pa.Table:
    metrics = [
        (1, round_no, rng.choice([0.6, 0.7, 0.7, nan, None]))
        for round_no in range(1, 1200, 9)
        for _ in range(2)
    ]
    metrics += [
        (1, 1300, 0.9),
        (2, 1, 0.6),
        (2, 501, 0.6),
        (3, 1, 0.6),
        (3, 500, 0.5),
        (4, 1, 0.6),
        (4, 900, 0.7),
    ]
    metrics += [
        (5, 3, nan),
        (6, 7, 0.5),
        *((7, round_no, round_no / 2000) for round_no in range(1, 1500, 20)),
    ]
    rows = [
        {"run_id": run_id, "round_no": round_no, "eval_auc": auc}
        for run_id, round_no, auc in metrics
    ]
    return _build_table(rows, round_no=pa.int32(), eval_auc=pa.float64())
