"""Generators for small tables consisting mostly of edge cases. All data, valid or corrupt, is synthetic."""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from civiclake.schema import ARABIC_HEADERS, FIELDS

WORDS = ["ورشة", "بيانات", "صحة", "Data", "FORUM", "في", "2026", "😀", "co-op", "سوق"]

# Maps each field to (valid values, invalid or borderline values).
FIELD_VALUES = {
    "entity": (
        [
            "هيئة",
            "هيئه",
            "هيية",
            "هيئات",
            "Ab",
            "ab",
            "a",
            "b",
            "😀",
            "\uffee",
            "x😀y",
            "xy",
        ],
        [None, "", " هيئة\u00a0"],
    ),
    "event_type": (["ندوة", "معرض", "Talk", "talk"], [None, "", " ", "N/A", "-"]),
    "start_date": (
        ["1/4/2026", "01/04/2026", "1/6/2026", "3/1/2026", "12/31/2027"],
        [
            None,
            "",
            "2/30/2026",
            " 1/4/2026\t",
            "1/4/26",
            "1/1/0000",
            "10/10/1582",
            "٣/٣/٢٠٢٦",
            "1/1/2028",
            "1/4/2026\n",
        ],
    ),
    "end_date": (
        ["1/4/2026", "1/6/2026", "4/4/2026", "4/5/2026"],
        [None, "2/29/2028", "2026-01-04", "12/31/2025"],
    ),
    "venue_type": (["قاعات", "فنادق"], [None, "", "NA"]),
    "venue": (
        ["قاعة", "Hall, east", 'The "Dome"'],
        [None, "", "\u3000", "Gate 2. North", "a\\", "two\r\nlines"],
    ),
    "city": (["جدة", "أبها", "\uffee", "😀"], [None, "", "\x1fجدة ", "null"]),
}
EDGE_CASE_IDS = [
    None,
    "",
    "gov-2026-0001",
    "GOV-2026-0001\n",
    " GOV-2026-0002",
    "GOV-٢٠٢٦-٠٠٠١",
    "GOV-2026-00003",
    "GOV-2026-0004\r",
]


def generate_record(rng: random.Random, ids: int) -> dict:
    record = {
        name: rng.choice(edge_cases if rng.random() < 0.1 else valid)
        for name, (valid, edge_cases) in FIELD_VALUES.items()
    }
    separators = [" ", " ", " ", "  ", ". ", "! ", "؟ ", "\n", "\u00a0", ", ", '"']
    title = "".join(
        rng.choice(WORDS) + rng.choice(separators) for _ in range(rng.choice([1, 1, 4]))
    )
    record["title"] = rng.choice([None, "", " \t"]) if rng.random() < 0.06 else title
    valid_id = f"GOV-2026-{rng.randrange(ids):04d}"
    record["request_id"] = rng.choices(
        [valid_id, "GOV-0000-0000", rng.choice(EDGE_CASE_IDS)], [5, 3, 1]
    )[0]
    return {name: record[name] for name in FIELDS}


def generate_records(rng: random.Random, count: int, ids: int) -> list[dict]:
    records = [generate_record(rng, ids) for _ in range(count)]
    return records + rng.choices(records, k=count // 8)


def generate_payloads(rng: random.Random, count: int) -> list[str | None]:
    payloads = []
    for record in generate_records(rng, count, ids=count // 3):
        text = json.dumps(record, ensure_ascii=rng.random() < 0.5)
        edge_cases = [
            None,
            "",
            "null",
            "{}",
            f"[{text}]",
            text[:-9],
            f"{text} x",
            text + text,
            f" {text}\r\n",
            text.replace("null", "NaN"),
            text.replace('"city"', '"City"'),
            text[:-1] + ', "venue": 5}',
            '{"city": [1, {"a": 1}], "paid": true, ' + text[1:],
            text[:-1] + ', "more": {"city": "x"}}',
        ]
        payloads.append(rng.choice(edge_cases) if rng.random() < 0.3 else text)
    return payloads


def _generate_export_file(rng: random.Random) -> str:
    columns = rng.choice(
        [list(FIELDS)] * 3
        + [list(FIELDS[::-1]), list(FIELDS[1:]), [*FIELDS, "budget"], ["city", *FIELDS]]
    )
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        lineterminator=rng.choice(["\n", "\r\n"]),
    )
    writer.writerow(
        [rng.choice([name, ARABIC_HEADERS.get(name, name)]) for name in columns]
    )
    for record in generate_records(rng, rng.choice([0, 3, 9]), ids=40):
        writer.writerow(
            [record.get(name, "1") for name in columns][
                : rng.choice([0, 4, 99, 99, 99, 99])
            ]
        )
    return rng.choice(["", "\ufeff"]) + buffer.getvalue().removesuffix(
        rng.choice(["", writer.dialect.lineterminator])
    )


def generate_edge_case_tables(seed: int = 7) -> dict[str, pa.Table]:
    rng = random.Random(seed)

    def generate_timestamps(count: int, window_minutes: int) -> list[datetime]:
        return [
            datetime(2026, 7, 1, tzinfo=UTC)
            + timedelta(minutes=rng.randrange(window_minutes))
            for _ in range(count)
        ]

    def build_event_table(
        records: list[dict], id_column: str, **group_counts: int
    ) -> pa.Table:
        columns = {id_column: rng.sample(range(-50, 10_000), len(records))}
        columns |= {
            name: [rng.randrange(count) for _ in records]
            for name, count in group_counts.items()
        }
        return pa.table(
            columns
            | {
                name: pa.array([record[name] for record in records], pa.string())
                for name in FIELDS
            }
        )

    overrides = {
        "entity": "هيئة",
        "title": "ورشة. Data",
        "start_date": "soon",
        "city": " ",
    }
    reviewed = [
        generate_record(rng, 1) | overrides | {"request_id": f"GOV-2027-{number:04d}"}
        for number in range(12)
    ]
    files = ["", "\ufeff", *[_generate_export_file(rng) for _ in range(24)]]
    payloads = generate_payloads(rng, 150)
    questions = [
        None,
        " ",
        "zzz",
        "في",
        "DATA data forum",
        "ورشة صحة؟",
        "gov-2026-0003، GOV-0000-0000.",
        "xGOV-2026-0001 GOV-2026-9999",
    ]
    log_ids = [*range(len(questions)), 3, 6]
    tokens = [*(word.lower() for word in WORDS), "جدة", "أبها", "ندوة", "قاعة", "هيئة"]
    texts = [
        None,
        "",
        " \n",
        "One",
        *[record["title"] for record in generate_records(rng, 30, 1)],
    ]
    return {
        "event_records": build_event_table(
            generate_records(rng, 400, ids=150), "row_no", delivery_id=120
        ),
        "reviewed_records": build_event_table(reviewed + reviewed[:2], "row_no"),
        "event_updates": build_event_table(
            generate_records(rng, 120, ids=220), "update_no", batch_id=30
        ),
        "export_files": pa.table(
            {
                "file_id": range(len(files), 0, -1),
                "file_name": ["a.csv"] * len(files),
                "content": files,
            }
        ),
        "event_messages": pa.table(
            {
                "msg_offset": rng.sample(range(999), len(payloads)),
                "sent_at": generate_timestamps(len(payloads), 400),
                "payload": payloads,
            }
        ),
        "questions": pa.table(
            {"question_id": range(len(questions)), "question": questions}
        ),
        "question_log": pa.table(
            {
                "log_id": log_ids,
                "asked_at": generate_timestamps(len(log_ids), 1),
                "question": [questions[index] for index in log_ids],
            }
        ),
        "judgments": pa.table(
            {
                "log_id": rng.choices(range(len(questions) + 1), k=120),
                "request_id": [
                    generate_record(rng, 200)["request_id"] for _ in range(120)
                ],
                "relevant": pa.array(
                    rng.choices([0, 0, 0, 1, None], k=120), pa.int32()
                ),
            }
        ),
        "token_vectors": pa.table(
            {
                "token": tokens,
                "weights": pa.array(
                    [[rng.gauss() for _ in range(64)] for _ in tokens],
                    pa.list_(pa.float32()),
                ),
            }
        ),
        "run_log": pa.table(
            {
                "event_time": generate_timestamps(300, 20),
                "event_type": rng.choices(
                    ["START", "COMPLETE", "FAIL", "FAIL", "ABORT", None], k=300
                ),
                "run": [
                    {"run_id": rng.choice([None, *"abcdefghijklmnopqrstuvwxyz"])}
                    for _ in range(300)
                ],
                "job": [
                    {
                        "namespace": rng.choice([None, "east"]),
                        "name": rng.choice([None, "a", "b"]),
                    }
                    for _ in range(300)
                ],
                "producer": ["test"] * 300,
            }
        ),
        "documents": pa.table({"doc_id": range(len(texts)), "text": texts}),
        "benchmark": pa.table({"item_id": range(len(questions)), "text": questions}),
    }


def write_tables(tables: dict[str, pa.Table], output_dir: Path) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
