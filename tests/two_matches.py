"""Synthetic test data for two small matches, with their expected output tables."""

import json
from pathlib import Path


def make_pass_event(
    passer: str, recipient: str | None, team: str = "Red", **pass_fields
) -> dict:
    event = {
        "type": {"name": "Pass"},
        "team": {"name": team},
        "player": {"name": passer},
    }
    return (
        event | {"pass": {"recipient": {"name": recipient}, **pass_fields}}
        if recipient
        else event
    )


EVENT_FILES = {
    "events/1001.json": [
        make_pass_event("Ana", "Bea"),
        make_pass_event("Ana", "Bea", outcome=None),
        make_pass_event("Bea", "Cy"),
        make_pass_event("Cy", "Ana"),
        make_pass_event("Ana", "Cy", outcome={"name": "Incomplete"}),
        make_pass_event("Dee", "Eli", "Blue"),
        {"type": {"name": "Shot"}, "team": {"name": "Blue"}, "player": {"name": "Eli"}},
    ],
    "events/1002.json": [
        make_pass_event("Ana", "Bea"),
        make_pass_event("Bea", "Ana"),
        make_pass_event("Cy", None),
        make_pass_event("Cy", "Bea", outcome={}),
        make_pass_event("Cy", "Bea") | {"type": {"name": "pass"}},
    ],
}
MATCH_LIST_KEY = "matches/competition_id=1/season_id=2/matches.json"
MATCH_LIST = [
    {
        "match_id": 1001,
        "match_date": "2024-01-01",
        "competition": {"competition_name": "Cup"},
        "season": {"season_name": "2024"},
        "home_team": {
            "home_team_name": "Red",
            "managers": [{"id": 1, "name": "Zoé", "country": {"id": 7}}],
        },
        "away_team": {"away_team_name": "Blue"},
    },
    {
        "match_id": 1002,
        "match_date": "2024-01-05",
        "competition": {"competition_name": "Cup"},
    },
    {"match_id": 1002, "match_date": "2024-01-06"},
    {"match_id": 0},
    {"match_date": "2024-01-09"},
]

EXPECTED_FACTS = [
    ("1001", "Ana", "Bea", "Red", 2),
    ("1001", "Bea", "Cy", "Red", 1),
    ("1001", "Cy", "Ana", "Red", 1),
    ("1001", "Dee", "Eli", "Blue", 1),
    ("1002", "Ana", "Bea", "Red", 1),
    ("1002", "Bea", "Ana", "Red", 1),
]
EXPECTED_COUNTS = [*EXPECTED_FACTS, ("1002", "Cy", None, "Red", 1)]
EXPECTED_LEADERBOARD = [
    (1, "Ana", "Red", 1.153),
    (2, "Bea", "Red", 1.124),
    (3, "Cy", "Red", 0.625),
]


def write_files(folder: Path, files: dict) -> None:
    """Write each file under `folder`, serializing non-bytes content as JSON."""
    for key, content in files.items():
        (folder / key).parent.mkdir(parents=True, exist_ok=True)
        (folder / key).write_bytes(
            content if isinstance(content, bytes) else json.dumps(content).encode()
        )


def land(lake_dir: Path, batch_id: str, files: dict, finished: bool = True) -> None:
    write_files(lake_dir / "bronze" / f"batch_id={batch_id}", files)
    if finished:
        write_files(
            lake_dir / "bronze", {f"manifests/{batch_id}.json": {"batch_id": batch_id}}
        )
