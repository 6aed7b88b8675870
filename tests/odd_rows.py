"""Small edge-case datasets with nulls, duplicates, ties and hot keys. All rows are synthetic, including corrupted text."""

from __future__ import annotations

import json
import math
from random import Random

from tests.support import at
from wattlake.schemas import EMBEDDING_SIZE

WORDS = "the the the of and valve valve? pump boiler Meter meter tariff solar ΟΔΟΣ İstanbul 100% {page} 倉庫".split()
EDGE_CASE_KWH = (None, math.nan, math.inf, 0.0, -0.0, -3.0, 900.0)


def generate_datasets() -> dict[str, list[tuple]]:
    rng = Random(7)
    readings = _generate_readings(rng)
    return {
        "meter_readings": readings,
        "reading_corrections": _generate_corrections(rng, readings),
        "reading_feed": [
            (3 * seq, at(seq / 5), _generate_payload(rng)) for seq in range(300)
        ],
        "reading_messages": _generate_messages(rng),
        "guide_docs": _generate_documents(rng),
        "stored_chunks": _generate_chunks(rng),
        "user_questions": _generate_questions(rng),
        "retriever_hits": _generate_hits(rng),
        "relevance_labels": [
            (
                rng.randrange(14),
                rng.randrange(-5, 70),
                rng.choice([None, -1, 0, 1, 2, 3]),
            )
            for _ in range(500)
        ],
        "lineage_events": _generate_events(rng),
    }


def _maybe_edge_case(rng: Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _random_meter_id(rng: Random) -> str:
    return "M0" if rng.random() < 0.4 else f"M{rng.randrange(1, 8)}"


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 12) + [rows[5]] * 40
    rng.shuffle(with_duplicates)
    return with_duplicates


def _generate_readings(rng: Random) -> list[tuple]:
    rows = []
    for seq in range(-3, 600):
        meter_id = _random_meter_id(rng)
        hours = seq // 2 - rng.choice([0, 0, 0, 0, 1, 6, 7, 50, -9])
        reading = [
            meter_id,
            f"Hall {(int(meter_id[1]) + seq // 200) % 3}",
            rng.randrange(8, 80) / 8,
            at(hours),
        ]
        if seq // 20 % 3:
            column_edge_cases = (
                (None, "", " ", "m0"),
                (None, "", "Hall 9"),
                EDGE_CASE_KWH,
                (None, at(days=-9000), at(3, micros=1)),
            )
            reading = [
                _maybe_edge_case(rng, value, *edge_cases)
                for value, edge_cases in zip(reading, column_edge_cases)
            ]
        rows.append(
            (
                seq,
                max(seq // 20, 9) if seq > 20 else 0,
                *reading,
                at(seq // 2 + rng.choice([0, 0, 1])),
            )
        )
    return _add_duplicates(rng, rows)


def _generate_corrections(rng: Random, readings: list[tuple]) -> list[tuple]:
    return [
        (
            seq,
            at(seq, days=30),
            (
                _maybe_edge_case(rng, meter_id, None, "M-new")
                if meter_id not in ("M3", "M4")
                else "M-new"
            ),
            _maybe_edge_case(rng, building, None, "Annex"),
            _maybe_edge_case(rng, seq / 4, None, -1.0),
            _maybe_edge_case(rng, event_time, None, at(0.5)),
        )
        for seq, (_, _, meter_id, building, _, event_time, _) in enumerate(
            rng.choices(readings[:90], k=70), start=1
        )
    ]


def _generate_payload(rng: Random) -> str | None:
    event_time = at(rng.randrange(40) / 2)
    timestamp_strings = [
        event_time.isoformat(),
        f"{event_time:%Y-%m-%d %H:%M:%S}",
        f"{event_time:%Y-%m-%dT%H:%M:%S}.000000Z",
    ]
    record = {
        "meter_id": _maybe_edge_case(rng, _random_meter_id(rng), None, "", 7),
        "building": _maybe_edge_case(
            rng, rng.choice(["Hall 0", "Hall 1", 'Café "2"', ""]), None, ["Hall"]
        ),
        "consumption_kwh": _maybe_edge_case(
            rng, rng.randrange(1, 80) / 8, None, "2.5", "n/a", 0, -1
        ),
        "timestamp": _maybe_edge_case(
            rng,
            rng.choice(timestamp_strings),
            int(event_time.timestamp()),
            "2026-02-30T00:00:00",
        ),
    }
    payload = json.dumps(record)
    return _maybe_edge_case(rng, payload, None, "", payload[:-9], f"[{payload}]")


def _generate_messages(rng: Random) -> list[tuple]:
    values = [
        payload and payload.encode()
        for payload in (_generate_payload(rng) or None for _ in range(300))
    ]
    rows = [
        (
            seq,
            _maybe_edge_case(rng, b"M0", None, b"\xff"),
            _maybe_edge_case(rng, value, b'{"a": "\xc3"}'),
            at(seq / 4),
        )
        for seq, value in enumerate(values)
    ]
    return _add_duplicates(rng, rows)


def generate_text(rng: Random, n_words: int) -> str:
    separators = [" "] * 20 + ["\n", "\n\n", "\t", "\u00a0", "\r\n"]
    return "".join(
        rng.choice([*WORDS, f"part{rng.randrange(300)}"]) + rng.choice(separators)
        for _ in range(n_words)
    )


def _generate_documents(rng: Random) -> list[tuple]:
    shared_page = generate_text(rng, 150)
    bodies = [
        None,
        "",
        " \f\u3000\f",
        "x" * 1300,
        f"{shared_page}\f",
        "😀" * 499 + " é",
    ]
    bodies += [
        f"{shared_page}\f\f{generate_text(rng, rng.randrange(300))}" for _ in range(14)
    ]
    rng.shuffle(bodies)
    return [
        (
            i - 2,
            f"guide-{rng.randrange(9)}.txt",
            at(days=rng.choice([1, 3, 7, 9])),
            body,
        )
        for i, body in enumerate(bodies)
    ]


def vector(rng: Random) -> list[float]:
    topic_rng = Random(rng.randrange(4))
    return [
        (topic_rng.gauss(0, 1) + rng.gauss(0, 0.7)) / 24 for _ in range(EMBEDDING_SIZE)
    ]


def _generate_edge_case_vectors(rng: Random) -> list[list | None]:
    invalid_vectors = [
        [value, *vector(rng)[1:]] for value in (None, math.nan, -math.inf)
    ]
    return [None, [], vector(rng)[1:], [0.0] * EMBEDDING_SIZE, *invalid_vectors]


def _generate_chunks(rng: Random) -> list[tuple]:
    contents = [(generate_text(rng, 12), vector(rng))] * 22
    contents += [(text, vector(rng)) for text in (None, None, "", "", " ")]
    contents += [
        (generate_text(rng, 9), embedding)
        for embedding in _generate_edge_case_vectors(rng)
    ]
    contents += [
        (generate_text(rng, rng.randrange(1, 40)), vector(rng)) for _ in range(32)
    ]
    rng.shuffle(contents)
    return [
        (i - 1, f"source-{i % 3}", rng.choice([None, 0, 1]), *content)
        for i, content in enumerate(contents)
    ]


def _generate_questions(rng: Random) -> list[tuple]:
    texts = [
        None,
        "",
        "unheard",
        "the",
        "PUMP  pump",
        "valve? {context} %s",
        "οδος",
        generate_text(rng, 200),
    ]
    rows = [(text, vector(rng)) for text in texts] + [
        (generate_text(rng, 4), embedding)
        for embedding in _generate_edge_case_vectors(rng)[:5]
    ]
    return [(question_id, *row) for question_id, row in enumerate([*rows, rows[4]])]


def _generate_hits(rng: Random) -> list[tuple]:
    rows = [
        (
            search_id,
            search_id % 16 if search_id % 3 else 4,
            retriever,
            rank,
            rng.choice([None, 8, 8, rng.randrange(75)]),
        )
        for search_id in range(40)
        for retriever in range(rng.randrange(1, 4))
        for rank in range(1, 120 if search_id == 7 else rng.randrange(2, 7))
    ]
    return _add_duplicates(rng, rows)


def _generate_events(rng: Random) -> list[tuple]:
    rows = [
        (
            f"run-{rng.randrange(25)}",
            rng.choice(
                ["START", "START", "START", "COMPLETE", "COMPLETE", "FAIL", "ABORT"]
            ),
            at(rng.randrange(90) / 2, micros=rng.choice([0, 0, 250])),
            rng.choice(["north", "north", "North", ""]),
            rng.choice(["quality_gate", "quality_gate", "gold", "rag"]),
            rng.choice(["scheduler", "scheduler", "script"]),
        )
        for _ in range(500)
    ]
    return _add_duplicates(rng, rows)
