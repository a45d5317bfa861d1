"""Generate a small dataset with edge-case rows in every table.

All IDs, scores and malformed strings are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Sorted by the bytes of the uppercased name, which differs from the table's column order.
DIMENSIONS = ["d_competency_1", "d_ecb_sd", "d_ec_1", "d_ec_10_2", "d_ec_1_3"]
DIMENSIONS += [*(f"d_ec_{i}" for i in range(2, 10)), "d_ec_sd"]
OTHER_COLUMNS = [
    "row_key",
    "tenantid",
    "testid",
    "userid",
    "etlinserttime",
    "durationsec",
    "remark",
]
INVALID_NUMBERS = ["", " ", "N/A", "NaN", "Infinity", "1e999", "7,5", "7,", "85%"]
INVALID_NUMBERS += ["7d", "0x1p3", "\t7", "7\n", "٧", "7 5", "."]
NUMBER_FORMATS = ["8", "8.", " 8.0 ", "+8.00", "8E0", ".8e1", "80e-1", "008"]
EDGE_CASE_TENANTS = [None, "", "acme", "12 456", "１２３４５６", "12_3", "-12345"]
# The last two sort differently by UTF-8 bytes than by UTF-16 code units.
EDGE_CASE_USERS = [
    "",
    "12",
    "12*******",
    "1234567890",
    "a b",
    "a_b",
    "100%",
    "李",
    "Ａ",
    "😀",
]
RECURRING_USERS = [*EDGE_CASE_USERS, *map(str, range(100, 106))]
EDGE_CASE_TIMES = [
    None,
    "",
    "2024/06/25",
    "2024-06-21 00:00:00.000",
    "2024-06-28 12:00:00.000",
]
EDGE_CASE_TIMES += ["2024-06-25 99:00", "2024-13-01"]
EDGE_CASE_SIMILARITIES = [
    None,
    "",
    "NaN%",
    "93,5%",
    "93.5",
    " 93%",
    "93.%",
    "93%\n",
    "093.50%",
]
EDGE_CASE_KEYS = ["256_123456_big_a_b", "64_123456_big_a_b", "064", "064_123456"]
EDGE_CASE_KEYS += ["065_123456_big_a_b", "064_123456_big_a_a", "____"]
BASE_TIMESTAMP = datetime(2024, 7, 1)


def write_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    attempts = _make_attempts(rng)
    stored_pairs = _make_stored_pairs(rng)
    keys = [row["row_key"] for row in stored_pairs]
    tables = {
        "raw_score_rows": [_make_raw_row(rng, attempt) for attempt in attempts]
        + _make_edge_case_raw_rows(),
        "score_lines": _with_duplicates(rng, _make_lines(attempts)),
        "score_changes": _with_duplicates(rng, _make_changes(rng, attempts)),
        "stored_pairs": stored_pairs,
        "pair_puts": _with_duplicates(rng, _make_puts(rng, keys)),
        "pair_deletes": _with_duplicates(rng, _make_deletes(rng, keys)),
        "lookup_requests": _with_duplicates(rng, _make_requests(rng, attempts)),
        "hiring_labels": [
            {"row_key": key, "hired": rng.choice([True, False, False, False, None])}
            for key in [*(attempt["row_key"] for attempt in attempts[::2]), "unknown"]
        ],
        "threshold_settings": [
            {
                "setting_id": setting_id,
                "max_diff": max_diff,
                "min_similarity": min_similarity,
                "min_dims": min_dims,
            }
            for setting_id, (max_diff, min_similarity, min_dims) in enumerate(
                [
                    (2.0, 80.0, 10),
                    (1.0, 90.0, 11),
                    (0.0, 80.0, 0),
                    (3.5, 0.0, 6),
                    (2.0, 100.0, 10),
                    (2.0, 80.0, 40),
                ]
            )
        ],
        "dimension_list": [
            {"qualifier": name.upper(), "dim_family": "EC"} for name in DIMENSIONS[2:]
        ],
    }
    columns = [*OTHER_COLUMNS, *reversed(DIMENSIONS), "d_never_filled"]
    schemas = {
        "assessment_scores": pa.schema(dict.fromkeys(columns, pa.string())),
        "threshold_settings": pa.schema(
            {
                "setting_id": pa.int64(),
                "max_diff": pa.float64(),
                "min_similarity": pa.float64(),
                "min_dims": pa.int32(),
            }
        ),
    }
    for name, rows in {"assessment_scores": attempts, **tables}.items():
        pq.write_table(
            pa.Table.from_pylist(rows, schemas.get(name)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _make_attempts(rng: random.Random) -> list[dict]:
    rows = []

    def add_attempt(
        tenant: str | None, test: str | None, user: object, scores: list
    ) -> None:
        valid_time = f"2024-0{rng.randint(3, 6)}-{rng.randint(18, 29)} 09:00:00.000"
        rows.append(
            {
                "row_key": f"{rng.getrandbits(64):016x}",
                "tenantid": tenant,
                "testid": test,
                "userid": None if user is None else str(user),
                "etlinserttime": (
                    rng.choice(EDGE_CASE_TIMES) if rng.random() < 0.2 else valid_time
                ),
                "durationsec": rng.choice([None, "600"]),
                "remark": rng.choice([None, None, "", 'said "no",\nthen left']),
                **{
                    name: None if score is None else str(score)
                    for name, score in zip(DIMENSIONS, scores)
                },
            }
        )

    def jitter_scores(centroid: list[float], stddev: float) -> list[float | None]:
        """Add Gaussian noise and an occasional null, rounding to 0.5 so many differences equal `max_diff`."""
        scores = [round(2 * rng.gauss(score, stddev)) / 2 for score in centroid]
        if rng.random() < 0.15:
            scores[rng.choice([0, 5, -1, -1])] = None
        return scores

    # A large percent-scale test: clusters, two duplicated users, one user with many retakes, and shared scores.
    centroids = [[rng.uniform(55, 98) for _ in range(12)] for _ in range(9)]
    for _ in range(200):
        add_attempt(
            "123456",
            "big",
            rng.randrange(100, 280),
            jitter_scores(rng.choice(centroids), 0.8),
        )
    base_scores = [round(score) for score in max(centroids, key=sum)]
    for i in range(24):
        add_attempt("123456", "big", "copied", base_scores)
        add_attempt(
            "123456", "big", "copied_too", [f"{score + 1:.2f}" for score in base_scores]
        )
        add_attempt("123456", "big", "", jitter_scores(base_scores, 0.6))
        add_attempt("123456", "big", 300 + i % 12, [score - 1 for score in base_scores])
    for test in ("ten", "Ten", None, "null", "", "a_b"):
        for user in RECURRING_USERS:
            add_attempt(
                "123456",
                test,
                user,
                [score and min(score, 10) for score in jitter_scores([7.6] * 11, 0.9)],
            )
    for step in range(14):
        add_attempt("1234567", "chain", 500 + step * 5 % 14, [71 + 1.5 * step] * 10)
    for user in range(3):
        add_attempt("12345", "short", user, [8] * (9 if user else 12))
        add_attempt("12345", "stray", user, [9] * 9 + [9 + 0.75 * user])
        add_attempt("12345", "blank", user, [8] * 10 * user)
        add_attempt(
            "12345", "edge", user, [7.3 + 2 * (user % 2), 7.0 + user, -1, *[10] * 7]
        )
        add_attempt("12345", "ragged", user, [9] * 10 + [1.5] * (2 - user))
        add_attempt("000256_b", "x", user, [8 + user / 4] * 10)
        add_attempt("000256", "b_x", user, [8 + user / 2] * 10)
    add_attempt("12345", "alone", 1, [7] * 10)
    for user, text in enumerate([*INVALID_NUMBERS, *NUMBER_FORMATS]):
        add_attempt("654321", "spelling", user, [8, 8, text, *[8] * 6, text])
    for tenant in EDGE_CASE_TENANTS:
        add_attempt(tenant, "ten", rng.choice([1, None]), [8] * 9 + ["N/A"])
    add_attempt("654321", "spelling", None, [8] * 3)
    rng.shuffle(rows)
    return rows


def _extract_cells(attempt: dict, columns: list[str]) -> list[tuple[str, str]]:
    return [
        (name.upper(), attempt[name])
        for name in columns
        if attempt.get(name) is not None
    ]


def _make_cell(
    qualifier: str | None,
    version: int | None,
    content: bytes | None,
    family: str | None = "0",
) -> dict:
    return {
        "col_family": family,
        "qualifier": qualifier,
        "version_ms": version,
        "cell_bytes": content,
    }


def _make_raw_row(rng: random.Random, attempt: dict) -> dict:
    cells = [
        _make_cell(name, 5, text.encode())
        for name, text in _extract_cells(attempt, [*OTHER_COLUMNS[1:], *DIMENSIONS])
    ]
    edge_case_cells = [
        *(_make_cell("D_EC_1", version, b"8.5") for version in (None, -1, 5, 6)),
        *(
            _make_cell(name, version, b"\xff7")
            for name in ("D_EC_2", "USERID", "REMARK")
            for version in (4, 6)
        ),
        *(
            _make_cell(name, 9, b"8")
            for name in ("d_ec_1", "OLD_D_EC_1", "D_NEW", None)
        ),
        _make_cell("D_EC_1", 9, None),
        _make_cell("D_EC_1", 9, b"1", "other"),
        _make_cell("D_EC_1", 9, b"1", None),
        None,
    ]
    cells += [cell for cell in edge_case_cells if rng.random() < 0.03]
    rng.shuffle(cells)
    return {"row_key": attempt["row_key"], "cells": cells}


def _make_edge_case_raw_rows() -> list[dict]:
    wide_row_cells = [
        _make_cell("TENANTID", 1, b"777777"),
        *(_make_cell(f"D_X{i}", None, b"8") for i in range(520)),
    ]
    rows = [
        {
            "row_key": user,
            "cells": [_make_cell("USERID", 1, user.encode()), *wide_row_cells],
        }
        for user in ("long1", "long2")
    ]
    # A recently loaded test whose attempts match only after dropping cells that are not in the dimension list.
    recent_cells = [
        _make_cell("TENANTID", 1, b"888888"),
        _make_cell("ETLINSERTTIME", 1, b"2024-06-25 00:00:00.000"),
    ]
    recent_cells += [_make_cell(name.upper(), 1, b"8") for name in DIMENSIONS]
    for user, unlisted_value in (("low", b"1"), ("high", b"9"), ("spoiled", b"\xff")):
        cells = [
            _make_cell("USERID", 1, user.encode()),
            _make_cell("D_NEW", 1, unlisted_value),
            *recent_cells,
        ]
        rows.append({"row_key": user, "cells": cells})
    return [*rows, {"row_key": "empty", "cells": []}]


def _make_lines(attempts: list[dict]) -> list[dict]:
    lines = [
        (
            f"{row['tenantid']}_{row['testid']}_",
            ",".join(text for _, text in _extract_cells(row, ["userid", *DIMENSIONS])),
        )
        for row in attempts
    ]
    lines += [
        (key, "1" + ",8" * 10)
        for key in (
            None,
            "",
            "_",
            "__",
            "123456_",
            "123456_x",
            "123456__",
            "123456_x\n_",
        )
    ]
    lines += [
        ("999999_x_", text)
        for text in (
            None,
            "",
            ",",
            ",8",
            "user",
            "u,,",
            "u,8,,8",
            "u;8;8",
            "user,score",
        )
    ]
    lines += [("123456_ten_", "trailing" + ",8" * 11 + ",,,")]
    return [
        {"line_id": line_id, "group_key": key, "payload": text}
        for line_id, (key, text) in enumerate(lines)
    ]


def _make_changes(rng: random.Random, attempts: list[dict]) -> list[dict]:
    keys = (
        [row["row_key"] for row in attempts[:80]]
        + [f"new{i}" for i in range(40)]
        + ["hot"] * 50
    )
    complete_attempts = [
        attempt for attempt in attempts if len(_extract_cells(attempt, DIMENSIONS)) > 10
    ]
    changes = []
    for change_id in range(200):
        change_type = rng.choice(["put"] * 7 + ["delete", "delete", "PUT", "merge"])
        source = (
            {}
            if change_type == "delete"
            else rng.choice(complete_attempts if change_id % 4 else attempts)
        )
        edge_case_cells = [
            ("D_EC_1", None),
            ("D_EC_1", "8"),
            ("d_ec_2", "8"),
            (None, "8"),
        ]
        cells = _extract_cells(source, DIMENSIONS) + [
            cell for cell in edge_case_cells if rng.random() < 0.1
        ]
        rng.shuffle(cells)
        changed_at = _random_timestamp(rng)
        changes.append(
            {
                "change_id": change_id,
                "change_type": change_type,
                "row_key": (
                    source.get("row_key")
                    if source and change_id % 9 == 0
                    else rng.choice(keys)
                ),
                "changed_at": changed_at,
                "received_at": changed_at
                + timedelta(seconds=rng.choice([0, 3600, 3601, 86_400 * 9])),
                **{name: source.get(name) for name in OTHER_COLUMNS[1:5]},
                "cells": (
                    [{"qualifier": name, "cell_text": text} for name, text in cells]
                    if source
                    else None
                ),
            }
        )
    return [
        *changes,
        {
            **changes[0],
            "change_id": 200,
            "change_type": "put",
            "testid": "Ten",
            "cells": None,
        },
    ]


def _make_stored_pairs(rng: random.Random) -> list[dict]:
    users = sorted(
        {user.ljust(9, "*") for user in [*RECURRING_USERS, "departed", "left"]}
    )
    keys = [
        f"064_123456_{test}_{user_a}_{user_b}"
        for test in ("ten", "null", "a_b")
        for user_a in users
        for user_b in users
        if rng.random() < 0.4
    ]
    keys += [
        f"064_123456_big_copied***_{user}******" for user in range(100, 160)
    ] + EDGE_CASE_KEYS
    rows = [
        {
            "row_key": key,
            "similarity_text": _random_similarity_text(rng),
            "written_at": _random_timestamp(rng),
        }
        for key in keys
    ]
    bad_salt_fields = {
        "similarity_text": "81%",
        "written_at": BASE_TIMESTAMP + timedelta(minutes=75),
    }
    return rows + [
        {"row_key": salt + key[4:], **bad_salt_fields}
        for key in keys[:8]
        for salt in ("", "200_")
    ]


def _make_puts(rng: random.Random, keys: list[str]) -> list[dict]:
    return [
        {
            "put_id": put_id,
            "row_key": _random_key(rng, keys),
            "similarity_text": _random_similarity_text(rng),
            "put_at": _random_timestamp(rng),
        }
        for put_id in range(250)
    ]


def _make_deletes(rng: random.Random, keys: list[str]) -> list[dict]:
    return [
        {
            "delete_id": delete_id,
            "row_key": _random_key(rng, keys),
            "deleted_at": _random_timestamp(rng),
        }
        for delete_id in range(90)
    ]


def _make_requests(rng: random.Random, attempts: list[dict]) -> list[dict]:
    requested_attempts = (
        rng.sample(attempts, 250)
        + [{"tenantid": "123456", "testid": "big", "userid": "copied"}] * 40
    )
    return [
        {
            "request_id": request_id,
            **{name: row[name] for name in OTHER_COLUMNS[1:4]},
            "requested_at": _random_timestamp(rng),
        }
        for request_id, row in enumerate(requested_attempts)
    ]


def _random_key(rng: random.Random, keys: list[str]) -> str | None:
    return rng.choice(
        [
            *keys[:40],
            *[keys[0]] * 20,
            *EDGE_CASE_KEYS,
            None,
            "",
            f"{keys[1]} ",
            "001_new",
            "255_new",
        ]
    )


def _random_similarity_text(rng: random.Random) -> str | None:
    return rng.choice([*EDGE_CASE_SIMILARITIES, *["93.5%", "100%", "88.25%"] * 12])


def _random_timestamp(rng: random.Random) -> datetime:
    """Pick from a small set of timestamps so that ties between events are common."""
    return BASE_TIMESTAMP + timedelta(minutes=30 * rng.randrange(6))


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 10)
