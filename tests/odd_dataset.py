"""Generate a small dataset dominated by edge cases. All data, including the malformed files, is synthetic."""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from itertools import pairwise

import pyarrow.parquet as pq

from passnet.sources.dataset import TABLE_SCHEMAS
from tests.support import make_arrow_table

NAMES = [
    *("Ana", "Ana ", " Ana", "ana", "", "Zoé", "Zoé", "null", "Ａ", "\U0001f600"),
    *('Bo "B" Li', "Li, Bo", "two\nlines", "cr\r\nlf", "back\\", "Ж" * 310),
]
TEAMS = ["Varnhollow Rovers", "Quelmarsh Athletic", "quelmarsh athletic", "", None]
DATES = ["2022-01-05", "2022-01-05", "2023-09-01", "05/01/2022", "", None]
MATCH_FILES = [
    *(
        "bronze/events/7001.json",
        "late/7001.json",
        "7002.json.json",
        "events/match_id=7003.json",
        "events/7004.json",
    ),
    *(
        "events/07004.json",
        "events/0.json",
        "events/a b+c%20.json",
        "events/7005.json",
        "events/7006.json",
    ),
]
INGESTED_AT = datetime(2024, 6, 1, tzinfo=UTC)
STORED_MATCH_IDS = (0, -1, *range(7001, 7005), *range(7007, 7013))
STORED_NAMES = [*NAMES[2:], "alone", *(f"c{n}" for n in range(9))]
NAN, INFINITY = float("nan"), float("inf")

MALFORMED_FILES = [
    *(
        b"",
        b"  ",
        b'[{"type": {"name": "Pa',
        b"[{}][{}]",
        b"[{}],[{}]",
        b"[{}]]",
        b"{} x",
        b'["\xff"]',
    ),
    *(b"\xef\xbb\xbf[]", b"[NaN]", b"[{'type': 1}]", b"[1,]", b"7", b"null", b'"[{}]"'),
]
EDGE_CASE_ELEMENTS = [
    *(
        None,
        7,
        "text",
        '{"type": {"name": "Pass"}}',
        [],
        [{"type": {"name": "Pass"}}],
        True,
        {},
    ),
    *(
        {"type": "Pass"},
        {"player": ""},
        {"team": []},
        {"pass": 0},
        {"pass": {"recipient": "{}"}},
    ),
    {"type": {"name": "Pass"}, "pass": {"outcome": "Out"}},
    {"type": {"name": "Pass"}, "pass": {"outcome": False}},
    {
        "Type": {"name": "Pass"},
        "a.b": 1.5,
        "": {"": None},
        "big": 10**40,
        "quoted": "12",
    },
    {"a": {"b": {"c": {"d": {"e": {"f": {"g": {"h": [{"i": 1}], "j": {}}}}}}}}},
]


def write_edge_case_dataset(data_dir: str, seed: int = 7) -> str:
    return write_dataset(data_dir, _EdgeCaseGenerator(seed).tables())


def write_dataset(data_dir: str, tables: dict[str, list]) -> str:
    """Write every dataset table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = make_arrow_table(
            schema.replace(", other_fields: STRING", ""), tables.get(name, [])
        )
        pq.write_table(arrow_table, f"{data_dir}/{name}.parquet")
    return data_dir


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, list]:
        return {
            "match_events": [
                event
                for file_index in range(len(MATCH_FILES))
                for event in self.typed_events(file_index)
            ],
            "match_docs": [
                {
                    "source_file": source,
                    "doc_index": index,
                    **self.document(self.choice([None, 0, *range(7001, 7007)])),
                }
                for source in ("b", "a", "B")
                for index in range(11)
            ],
            "lineups": [self.lineup() for _ in range(300)],
            "seasons": [(1, 1, "One"), (1, 1, None), (1, 2, "Two"), (2, 1, None)],
            "source_responses": self.responses(),
            "bronze_files": self.landings(),
            "manifests": [
                (batch_id, INGESTED_AT, "feed", "bronze")
                for batch_id in ("b4", "b1", "b10", "b9")
            ],
            "edge_csv_files": self.edge_lists(),
            "stored_facts": self.facts(),
            "stored_matches": [
                self.stored_match(match_id) for match_id in STORED_MATCH_IDS
            ],
            "stored_players": [(name, self.choice(TEAMS)) for name in STORED_NAMES],
        }

    def rarely(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.08 else default

    def named(self, name: str | None, field: str = "name"):
        return self.rarely({field: name}, None, {})

    def event(self, team: str | None, passer: str, recipient: str) -> dict:
        pass_details = {
            "recipient": self.named(recipient),
            "outcome": self.rarely(None, {}, {"name": "Out"}),
        }
        return {
            "type": self.named(
                self.rarely("Pass", "pass", " Pass ", "\tPass", "Shot", "Shot")
            ),
            "team": self.rarely({"name": team}, None, {"name": self.choice(TEAMS)}),
            "player": self.named(passer),
            "pass": self.rarely(pass_details, None),
        }

    def point(self) -> list | None:
        valid_xy = [
            self.choice([0, 20, 33.3, 60, 119, 120]),
            self.choice([0, 19.9, 20, 60, 61, 80]),
        ]
        return self.rarely(
            valid_xy,
            None,
            [],
            [5],
            [5, 5, 5],
            [-1, 5],
            [5, 81],
            [None, 5],
            [NAN, NAN],
            [INFINITY, 1],
        )

    def typed_events(self, file_index: int) -> list[dict]:
        event_time = datetime(2022 + file_index % 2, 12, 31, 23, 50, tzinfo=UTC)
        recipient = "Ana"
        rows = []
        for index in range(600 if file_index == 0 else 120):
            event_time += timedelta(
                seconds=self.choice([0, 1, 5, 5.000001, 15, 15.000001])
            )
            passer = recipient
            recipient = self.choice(NAMES[: 5 + 3 * file_index])
            row = self.event(
                TEAMS[index // 8 % 2 + file_index % 3], passer, recipient
            ) | {
                "event_id": self.rarely(1000 * file_index + index, 1),
                "source_file": MATCH_FILES[file_index],
                "event_index": self.rarely(index, None, 3),
                "match_period": None if index % 37 == 0 else 1 + index // 60 % 3,
                "possession": self.rarely(index // 8, None),
                "event_time": self.rarely(event_time, None),
                "received_at": event_time
                + timedelta(minutes=self.choice([0, 12, 25, 9000])),
                "player_id": self.rarely(NAMES.index(passer), None, 7),
                "start_xy": self.point(),
                "under_pressure": self.choice([True, None]),
            }
            if row["pass"]:
                row["pass"] |= {
                    "length": self.rarely(self.randint(1, 50), None, NAN, INFINITY),
                    "end_xy": self.point(),
                }
            rows += [row] * self.rarely(1, 2, 3)
            if index % 3 == 0:
                receipt_time = event_time + timedelta(
                    seconds=self.choice([-0.000001, 0, 2, 5, 5.000001])
                )
                receipt = {
                    "type": {"name": "Ball Receipt"},
                    "player": self.named(recipient),
                    "event_time": receipt_time,
                }
                rows.append(
                    row | receipt | {"event_id": -row["event_id"], "pass": None}
                )
        return rows

    def managers(self) -> list | None:
        entries = [
            {"id": self.choice([1, 2, None]), "name": self.choice(["Mo", "Al", None])}
            for _ in range(3)
        ]
        return self.choice([None, [], entries[:1], entries, [None]])

    def document(self, match_id) -> dict:
        team_fields = {
            side: self.rarely(
                {f"{side}_name": self.choice(TEAMS), "managers": self.managers()}, None
            )
            for side in ("home_team", "away_team")
        }
        return team_fields | {
            "match_id": match_id,
            "match_date": self.choice(DATES),
            "competition": self.named("Ondrevale Cup", "competition_name"),
            "season": self.named(
                self.choice(["2022/2023", "2023/2024"]), "season_name"
            ),
            "home_score": self.rarely(self.randint(0, 2), None),
            "away_score": self.randint(0, 1),
        }

    def stored_match(self, match_id: int) -> tuple:
        labels = self.choice(["Ondrevale Cup", "Ondrevale Cup ", None]), self.choice(
            ["2022/2023", "2022/2023", None]
        )
        teams = self.rarely(self.sample(TEAMS[:2], 2), [None, ""], [TEAMS[0]] * 2)
        match = match_id, self.choice(DATES), *labels, *teams
        return *match, self.managers(), self.managers(), self.choice(["kept", None])

    def lineup(self) -> tuple:
        name = self.choice(NAMES)
        role = self.choice(["defender", "forward", None])
        player = self.rarely(NAMES.index(name), None, 70), self.rarely(name, None)
        return (
            self.randint(7001, 7006),
            1,
            self.choice(TEAMS),
            *player,
            9,
            self.choice([True, True, False, None]),
            role,
        )

    def pass_count(self) -> int:
        return self.rarely(self.randint(1, 4), 0, -2)

    def facts(self) -> list[tuple]:
        facts = {
            (match_id, self.choice(NAMES), self.choice(NAMES)): (
                self.choice(TEAMS),
                self.pass_count(),
            )
            for match_id in (
                "7001",
                "7001",
                "7001",
                "7002",
                "07004",
                "x",
                "0",
                *map(str, range(7007, 7012)),
            )
            for _ in range(14)
        }
        path_nodes = [f"c{n}" for n in range(14)]
        cycle_nodes = [f"r{n % 7}" for n in range(8)]
        for edge in [
            *pairwise(path_nodes),
            *pairwise(cycle_nodes),
            ("r3", "c0"),
            ("solo", "solo"),
            ("giver", "Ana"),
        ]:
            facts["7012", *edge] = ("Chain", 1)
        facts["7003", "c1", "c2"] = ("Chain", 2**31)
        return [(*key, *values) for key, values in facts.items()]

    def as_json(self, value) -> bytes:
        return json.dumps(
            value,
            indent=self.choice([None, 1]),
            ensure_ascii=self.choice([True, False]),
        ).encode()

    def event_file(self) -> bytes:
        events = [
            self.event(self.choice(TEAMS), self.choice(NAMES[:7]), self.choice(NAMES))
            for _ in range(70)
        ]
        return self.as_json(self.sample(events + EDGE_CASE_ELEMENTS, 80))

    def match_list(self, match_ids: range) -> bytes:
        edge_cases = [
            *map(self.document, (None, 0, "7001", 7001.5, True)),
            5,
            None,
            {"match_id": match_ids[0], "season": "x"},
        ]
        return self.as_json(
            [*map(self.document, [*match_ids, match_ids[0]]), *edge_cases]
        )

    def landings(self) -> list[tuple]:
        files = []
        for batch_index, batch_id in enumerate(("b1", "b10", "b3", "b4")):
            files += [
                (f"events/{match_id + batch_index}.json", batch_id, self.event_file())
                for match_id in range(7001, 7005)
            ]
            files += [
                (
                    f"lineups/{7001 + batch_index}.json",
                    batch_id,
                    [b"[]", b"3", b"{}", b"["][batch_index],
                )
            ]
            files += [
                ("competitions.json", batch_id, b"[]" + b" " * (batch_index // 3))
            ]
            for season_id in (1, 2 + batch_index):
                object_key = (
                    f"matches/competition_id=1/season_id={season_id}/matches.json"
                )
                files.append(
                    (
                        object_key,
                        batch_id,
                        self.match_list(
                            range(7000 + season_id, 7004 + season_id + batch_index)
                        ),
                    )
                )
        single_event_json = b"""{"type": 1, "type": {"name": "Pass"},
                    "player": {"name": "\\u0041na"}, "pass": {"recipient": {"name": "c0"}}}"""
        return [
            *files,
            *(
                (f"events/{9000 + index}.json", "b1", payload)
                for index, payload in enumerate(MALFORMED_FILES)
            ),
            ("events/7001.json", "b4", b""),
            ("events/7002.json", "b4", b"[]"),
            ("events/7005.json.json", "b4", self.event_file()),
            ("events/_a b+c%20.json", "b4", single_event_json),
            (
                "matches/competition_id=2/season_id=1/matches.json",
                "b1",
                self.as_json(self.document(8000)),
            ),
            (
                "matches/competition_id=2/season_id=2/matches.json",
                "b1",
                b'[{"match_id": 8001}',
            ),
            (
                "matches/competition_id=x/season_id=1/matches.json",
                "b1",
                b'[{"match_id": 8002}]',
            ),
        ]

    def responses(self) -> list[tuple]:
        return [
            ("competitions.json", 200, b"null"),
            ("matches/1/1.json", 200, self.match_list(range(7001, 7009))),
            (
                "matches/1/2.json",
                304,
                self.match_list(range(9000, 9000 + len(MALFORMED_FILES))),
            ),
            ("matches/2/1.json", 200, b"[]"),
            ("matches/3/1.json", 200, self.match_list(range(1, 2))),
            *(
                (f"events/{match_id}.json", 200, self.event_file())
                for match_id in (0, 1, 7001, 7002, 7003, 7004)
            ),
            *(
                (f"events/{9000 + index}.json", 200, payload)
                for index, payload in enumerate(MALFORMED_FILES)
            ),
            ("events/7005.json", 400, b"[]"),
            ("events/7006.json", None, b"[]"),
            ("events/7007.json", 200, None),
            *(
                (f"lineups/{match_id}.json", 200, b"{}")
                for match_id in (7001, 7002, 7005)
            ),
            ("lineups/7003.json", 500, None),
        ]

    def edge_lists(self) -> list[tuple]:
        edge_case_counts = [
            "x",
            "3.7",
            "",
            "9" * 22,
            " 4 ",
            "+5",
            "-1",
            "0",
            "1e2",
            "4\t",
            "4\n",
            "٤",
            "0" * 30 + "7",
        ]
        files = []
        for file_index in range(4):
            header = self.sample(
                ["match_id", "passer", "recipient", "team", "pass_count", "remark"], 6
            )
            buffer = io.StringIO()
            writer = csv.DictWriter(
                buffer, header, lineterminator=["\n", "\r\n"][file_index % 2]
            )
            writer.writeheader()
            for count in [
                *edge_case_counts,
                *map(str, self.choices(range(1, 5), k=60)),
            ]:
                record = {
                    "passer": self.choice(NAMES),
                    "recipient": self.choice(NAMES),
                    "team": self.choice(TEAMS),
                }
                match_id = self.choice(["7001", "7001", "10", "9", ""])
                writer.writerow(record | {"match_id": match_id, "pass_count": count})
            files.append((f"passes_{file_index}.csv", buffer.getvalue()))
        ragged_csv = "pass_count,match_id,passer,recipient\n\n1,5,new\n2,5,new,c0,more\r\n\r\n,,,\n \n#3,5,new,c1"
        return [
            *files,
            ("ragged.csv", ragged_csv),
            ("header only.csv", "match_id,passer"),
            ("empty.csv", ""),
        ]
