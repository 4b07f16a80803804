"""A synthetic edge-case dataset that satisfies only the tables' minimal constraints.

Names, numbers, timestamps and payloads are deliberately extreme or malformed. The data is also skewed:
one city, one coordinate pair and one set of duplicates each account for a large share of the rows.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

from skytally.schemas import OPENWEATHERMAP, RAW_TOPIC, WEATHERAPI
from tests.building import (
    ABSENT,
    Record,
    time_at,
    write_data_dir,
    make_message,
    observation,
    payload,
    poll,
    make_record,
    make_response,
    utc,
)

CITIES = ["Alda", "Alda", "Alda", "Bel Mar", "Cor", "Dun", "Eth", "Fal"]
EDGE_CASE_CITIES = [
    "",
    " ",
    "alda",
    "Alda ",
    "bel_mar",
    "Đồ",
    "Đồ",
    "a/b%c&d",
    'q"\\',
    "12",
    "null",
    "～",
    "𐐀",
]
EDGE_CASE_SOURCES = ["WeatherAPI", "other feed/2=b", "007"]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -999.0,
    0.0,
    60.0,
    -90.0,
    100.0,
    1e300,
]
EDGE_CASE_JSON_VALUES = [
    None,
    "n/a",
    "12",
    "",
    True,
    7,
    -1.5,
    [],
    [1],
    {},
    {"a": 1},
    ABSENT,
]
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "null",
    "{}",
    "[]",
    "[{}]",
    "7",
    '"text"',
    "<html>",
    '{"only": null}',
]
EDGE_CASE_TIMES = [
    utc("1900-01-01 00:00:01"),
    utc("1969-12-31 23:59:59.5"),
    utc("1970-01-01"),
    utc("2200-12-31 23:59"),
]
EDGE_CASE_LOCAL_TIMES = [
    "2025-3-9 2:30",
    "2024-11-03 01:30",
    "2025-04-06 02:30",
    "2025-02-30 10:00",
    "2025-04-05 07:15:00",
]
ZONES = [
    "Asia/Bangkok",
    "Asia/Kathmandu",
    "America/New_York",
    "Australia/Sydney",
    "UTC",
    "Mars/Olympus",
    "",
    None,
]
CONDITIONS = ["clear", "Clear ", "light rain", " RAIN", "Drain", "mist", "", " ", None]


class _EdgeCaseGenerator:
    def __init__(self) -> None:
        self.draw = random.Random(6)

    def mostly(
        self, default: Any, edge_cases: Sequence[Any], edge_case_rate: float = 0.12
    ) -> Any:
        return (
            self.draw.choice(edge_cases)
            if self.draw.random() < edge_case_rate
            else default
        )

    def city(self) -> str:
        return self.mostly(self.draw.choice(CITIES), EDGE_CASE_CITIES)

    def source(self) -> str:
        return self.mostly(
            self.draw.choice([WEATHERAPI, OPENWEATHERMAP]), EDGE_CASE_SOURCES, 0.02
        )

    def time(self, start_hour: int, end_hour: int) -> datetime:
        """Return a random timestamp on a 15-minute grid, so that ties and boundary values are common."""
        return time_at(minutes=15 * self.draw.randrange(4 * start_hour, 4 * end_hour))

    def temperature(self) -> float:
        return self.draw.choice([20.0, 22.0, 28.0, 29.9, 30.0, 32.0, 35.0])

    def spoiled(self, body: str) -> str | None:
        def corrupt(value: Any) -> Any:
            if isinstance(value, dict):
                fields = {
                    key: self.mostly(corrupt(child), EDGE_CASE_JSON_VALUES, 0.04)
                    for key, child in value.items()
                }
                return {
                    key: child for key, child in fields.items() if child is not ABSENT
                }
            return (
                [corrupt(child) for child in value]
                if isinstance(value, list)
                else value
            )

        text = json.dumps(
            corrupt(json.loads(body)),
            indent=self.mostly(None, [2]),
            ensure_ascii=self.draw.random() < 0.5,
        )
        return self.mostly(text, [*EDGE_CASE_BODIES, text[:-1], text + "}"])

    def call(self, source: str) -> Record:
        status = self.mostly(200, [None, 0, 203, 404, 429, 500, 599, 600], 0.35)
        return {
            "source": source,
            "city": self.city(),
            "status": status,
            "ingest_ts": self.time(0, 4),
        }

    def observation(self, seq: int) -> Record:
        observed = self.time(-104, -44)
        measures = {
            "temp_c": self.temperature(),
            "humidity": 50.0,
            "pressure_hpa": 1000.0,
            "wind_speed_ms": 3.0,
        }
        return observation(
            seq,
            self.mostly(observed, EDGE_CASE_TIMES, 0.02),
            source=self.source(),
            city=self.mostly(self.city(), [None], 0.05),
            condition=self.draw.choice(CONDITIONS),
            ingest_ts=observed + timedelta(hours=self.mostly(0, [-2, 1, 1.5, 30], 0.4)),
            **{
                name: self.mostly(value, EDGE_CASE_NUMBERS)
                for name, value in measures.items()
            },
        )

    def poll(self, seq: int) -> Record:
        source = self.source()
        fields = {"city": self.city(), "temp_c": self.temperature()}
        if self.draw.random() < 0.2:
            fields |= {
                "obs_time_utc": self.draw.choice(EDGE_CASE_LOCAL_TIMES),
                "dt": self.draw.choice([0, -1, 2**63, 1e13]),
            }
        body = self.spoiled(make_record(source, self.time(-50, -44), **fields))
        return poll(seq, body, cycle_id=self.draw.randrange(8), **self.call(source))

    def payload(self) -> str | None:
        weather = [
            {"description": self.draw.choice(CONDITIONS)}
            for _ in range(self.mostly(1, [0, 3]))
        ]
        return self.spoiled(
            payload(self.temperature(), name=self.city(), weather=weather)
        )

    def topic_record(self, offset: int) -> Record:
        event_time = self.time(0, 12)
        appended_at = event_time + timedelta(hours=self.mostly(0, [-50, 2, 2.01], 0.3))
        values = {
            "city": self.city(),
            "temperature": self.temperature(),
            "weather": self.draw.choice(CONDITIONS),
        }
        row = make_message(offset // 2, event_time, appended_at, **values) | {
            "partition_no": offset % 2
        }
        row |= {"payload": self.spoiled(row["payload"])}
        return row | self.mostly(
            {}, [{"topic": RAW_TOPIC, "payload": self.payload()}, {"topic": "other"}]
        )

    def place(self, city: str) -> Record:
        coords = self.mostly(
            (16.0, 179.99),
            [(16.1, -179.95), (16.2, 180.0), (90.0, 0.0), (91.0, 0.0), (None, 1.0)],
            0.6,
        )
        region = {
            "country": self.draw.choice(["XT", "XU", None]),
            "province": self.draw.choice(["North", None]),
        }
        return {
            "city": city,
            "lat": coords[0],
            "lon": coords[1],
            "tz_name": self.draw.choice(ZONES),
            **region,
        }

    def export(self, import_id: int) -> Record:
        row = self.observation(import_id)
        timestamp_variants = [
            None,
            "",
            "junk",
            "2025-04-01",
            "2025-04-01 07:00+07:00",
            "2025-04-31T00:00",
            "2025-04-01T00:00 ",
        ]
        return row | {
            "import_id": import_id,
            "obs_time_utc": self.mostly(
                row["obs_time_utc"].isoformat(), timestamp_variants
            ),
        }

    def with_copies(self, rows: list[Record]) -> list[Record]:
        with_duplicates = (
            rows
            + self.draw.choices(rows, k=len(rows) // 10)
            + [rows[0]] * (len(rows) // 2)
        )
        return self.draw.sample(with_duplicates, len(with_duplicates))


def write_edge_case_tables(directory: Path) -> str:
    """Write deterministic edge-case data for all standard tables."""
    generator = _EdgeCaseGenerator()
    city_lists = [
        None,
        "",
        " ,\t",
        "Alda,Alda, Bel Mar\n,Cor",
        ",".join(EDGE_CASE_CITIES),
    ]
    return write_data_dir(
        directory,
        providers=[
            {"source": source, "url_prefix": "https://feed.invalid/?q="}
            for source in (WEATHERAPI, "007")
        ],
        cities=[
            generator.place(city) for city in sorted({*CITIES, *EDGE_CASE_CITIES[:-3]})
        ],
        collector_runs=[
            {"run_id": run_id, "city_list": text}
            for run_id, text in enumerate(city_lists)
        ],
        poll_cycles=[
            {"cycle_id": n, "run_id": n * 3 % 7, "started_at": generator.time(0, 1)}
            for n in range(1, 30)
        ],
        provider_polls=generator.with_copies(
            [generator.poll(seq) for seq in range(-100, 700)]
        ),
        api_responses=generator.with_copies(
            [
                make_response(
                    n, generator.payload(), **generator.call(generator.source())
                )
                for n in range(600)
            ]
        ),
        topic_records=generator.with_copies(
            [generator.topic_record(offset) for offset in range(800)]
        ),
        observation_lake=generator.with_copies(
            [generator.observation(seq) for seq in range(-100, 3000)]
        ),
        observation_store=[generator.observation(seq) for seq in range(2800, 3400)],
        observation_imports=generator.with_copies(
            [generator.export(import_id) for import_id in range(150)]
        ),
    )
