"""Brute-force reference implementations of the data lake scans and loads, with rows as dicts."""

import csv
import hashlib
import io
import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

from tests.brute_force import graphs

FACT_COLUMNS = ("match_id", "passer", "recipient", "team", "pass_count")
EVENT_STRUCT_FIELDS = (
    "type",
    "team",
    "player",
    "pass",
    "pass.recipient",
    "pass.outcome",
)
MATCH_STRUCT_FIELDS = ("competition", "season", "home_team", "away_team")


def get_nested(value, path: str):
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def match_id_from_path(path: str) -> str:
    return path.rpartition("/")[2].replace(".json", "")


def get_integer_match_id(document) -> int | None:
    return (
        get_nested(document, "match_id")
        if type(get_nested(document, "match_id")) is int
        else None
    )


def decode(payload: bytes | None) -> tuple[str | None, object]:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return None, json.loads(
            (payload or b"").decode(), parse_constant=reject_constant
        )
    except UnicodeDecodeError:
        return "bad_encoding", None
    except ValueError:
        return "bad_json", None


def parse_elements(payload: bytes) -> list | None:
    value = decode(payload)[1]
    return (
        [value]
        if isinstance(value, dict)
        else value if isinstance(value, list) else None
    )


def scan(
    files: Iterable[dict], file_type: str
) -> Iterator[tuple[dict, int | None, str | None, object]]:
    """Yield (file, position, rejection reason, value) for each JSON element or unparseable file."""
    struct_fields = (
        EVENT_STRUCT_FIELDS if file_type == "events" else MATCH_STRUCT_FIELDS
    )
    for file in sorted(files, key=lambda file: (file["batch_id"], file["object_key"])):
        if not file["object_key"].startswith(f"{file_type}/"):
            continue
        elements = parse_elements(file["payload"])
        if elements is None:
            yield file, None, decode(file["payload"])[0] or "bad_json", None
        for position, element in enumerate(elements or []):
            is_valid = all(
                isinstance(get_nested(element, path), dict | None)
                for path in struct_fields
            )
            reason = (
                (None if is_valid else "bad_field")
                if isinstance(element, dict)
                else "not_object"
            )
            yield file, position, reason, element


def get_latest_files(files: list[dict], manifests: list[dict]) -> list[dict]:
    completed_batches = {manifest["batch_id"] for manifest in manifests}
    sorted_files = sorted(
        (file for file in files if file["batch_id"] in completed_batches),
        key=lambda file: file["batch_id"],
    )
    return list({file["object_key"]: file for file in sorted_files}.values())


def count_passes_in_events(events: Iterable[dict]) -> list[dict]:
    counts = Counter(
        (
            match_id_from_path(event["source_file"]),
            *(
                get_nested(event, f"{field}.name")
                for field in ("player", "pass.recipient", "team")
            ),
        )
        for event in events
        if get_nested(event, "type.name") == "Pass"
        and get_nested(event, "pass.outcome") is None
    )
    return [
        dict(zip(FACT_COLUMNS, (*group_key, count)))
        for group_key, count in counts.items()
    ]


def count_passes_in_files(files: list[dict]) -> list[dict]:
    valid_events = (
        (file, event) for file, _, reason, event in scan(files, "events") if not reason
    )
    return count_passes_in_events(
        {**event, "source_file": file["object_key"]} for file, event in valid_events
    )


def get_fact_key(fact: dict) -> tuple:
    return fact["match_id"], fact["passer"], fact["recipient"]


def facts_to_tuples(facts: Iterable[dict]) -> list[tuple]:
    return [tuple(fact[name] for name in FACT_COLUMNS) for fact in facts]


def upsert(*batches: Iterable[dict]) -> list[dict]:
    return list(
        {get_fact_key(fact): fact for batch in batches for fact in batch}.values()
    )


def build_facts(counts: list[dict]) -> list[dict]:
    valid_counts = (count for count in counts if None not in get_fact_key(count))
    return upsert(
        sorted(
            valid_counts,
            key=lambda c: (c["pass_count"], c["team"] is not None, c["team"] or ""),
        )
    )


def build_facts_by_batch(
    files: list[dict], manifests: list[dict]
) -> dict[str, list[dict]]:
    return {
        batch_id: [
            {**fact, "batch_id": batch_id}
            for fact in build_facts(
                count_passes_in_files(
                    [file for file in files if file["batch_id"] == batch_id]
                )
            )
        ]
        for batch_id in sorted(manifest["batch_id"] for manifest in manifests)
    }


def add_players(
    existing_players: list[dict], facts: list[dict]
) -> dict[str, str | None]:
    team_by_player = {row["player"]: row["team"] for row in existing_players}
    for fact in sorted(
        facts,
        key=lambda fact: (fact["match_id"], fact["team"] is None, fact["team"] or ""),
    ):
        team_by_player.setdefault(fact["passer"], fact["team"])
        team_by_player.setdefault(fact["recipient"], fact["team"])
    return team_by_player


def compute_player_scores(team_by_player: dict, facts: list[dict]) -> list[tuple]:
    edges = graphs.build_networks(
        f
        for f in facts
        if f["passer"] in team_by_player and f["recipient"] in team_by_player
    )[()]
    pagerank = graphs.pagerank(edges)
    betweenness = graphs.betweenness(edges)
    return [
        (name, team, pagerank.get(name, 0.15), betweenness.get(name, 0.0))
        for name, team in team_by_player.items()
    ]


def merge_matches(existing_matches: list[dict], files: list[dict]) -> dict[int, tuple]:
    """Upsert matches and return the date, competition, season, teams, manager names and note by match ID."""

    def get_manager_names(managers) -> list | None:
        return (
            [get_nested(manager, "name") for manager in managers]
            if isinstance(managers, list)
            else None
        )

    merged = {
        row["match_id"]: (
            *(row[name] for name in ("match_date", *MATCH_STRUCT_FIELDS)),
            *(
                get_manager_names(row[f"{side}_team_managers"])
                for side in ("home", "away")
            ),
            row["note"],
        )
        for row in existing_matches
    }
    for _, _, reason, document in scan(files, "matches"):
        if not reason and (match_id := get_integer_match_id(document)):
            merged[match_id] = (
                document.get("match_date"),
                *(
                    get_nested(document, f"{parent}.{parent}_name")
                    for parent in MATCH_STRUCT_FIELDS
                ),
                *(
                    get_manager_names(get_nested(document, f"{side}_team.managers"))
                    or []
                    for side in ("home", "away")
                ),
                merged.get(match_id, [None])[-1],
            )
    return merged


def parse_csv_records(files: list[dict]) -> list[dict]:
    records = []
    for file in files:
        for fields in csv.DictReader(
            io.StringIO(file["csv_text"].lstrip("\r\n"), newline="")
        ):
            record = {"file_name": file["file_name"]} | {
                name: fields.get(name) or None for name in FACT_COLUMNS
            }
            is_integer = re.fullmatch(r" *[+-]?[0-9]+ *", record["pass_count"] or "")
            is_int64 = is_integer and -(2**63) <= int(record["pass_count"]) < 2**63
            record["pass_count"] = int(record["pass_count"]) if is_int64 else None
            records.append(
                record
                | {
                    "status": (
                        "null_key"
                        if None in get_fact_key(record)
                        else "ok" if is_int64 else "bad_count"
                    )
                }
            )
    return records


def deduplicate_records(records: list[dict]) -> list[dict]:
    return upsert(
        sorted(records, key=lambda record: (record["file_name"], record["pass_count"]))
    )


def ingest(
    seasons: list[dict], responses: list[dict]
) -> tuple[list[tuple], list[dict], int]:
    """Return the ingestion report, the landed files and the number of listed matches (0 for a failed run)."""
    responses_by_path = {row["source_path"]: row for row in responses}
    report = {}
    files = {}

    def fetch(path: str, object_key: str | None = None) -> bool:
        status = get_nested(responses_by_path.get(path), "http_status")
        body = get_nested(responses_by_path.get(path), "body")
        error = (
            "unreachable"
            if status is None
            else "http_error" if status >= 400 else decode(body)[0] and "invalid"
        )
        outcome = (
            (error, None, None)
            if error
            else ("landed", len(body), hashlib.sha256(body).hexdigest())
        )
        report[path] = (path, object_key or path, *outcome)
        if not error:
            files[path] = {
                "batch_id": "",
                "object_key": object_key or path,
                "payload": body,
            }
        return not error

    match_list_paths = [
        "matches/{competition_id}/{season_id}.json".format(**season)
        for season in seasons
    ]
    object_keys = [
        "matches/competition_id={competition_id}/season_id={season_id}/matches.json".format(
            **s
        )
        for s in seasons
    ]
    match_ids = []
    if all([fetch("competitions.json"), *map(fetch, match_list_paths, object_keys)]):
        match_lists = (decode(files[path]["payload"])[1] for path in match_list_paths)
        match_ids = [
            get_integer_match_id(document)
            for value in match_lists
            if isinstance(value, list)
            for document in value
        ]
        match_ids = [match_id for match_id in match_ids if match_id is not None]
    for match_id in match_ids:
        if fetch(f"events/{match_id}.json"):
            fetch(f"lineups/{match_id}.json")
    return list(report.values()), list(files.values()), len(match_ids)


def profile_schema(files: list[dict]) -> list[tuple]:
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    occurrences = defaultdict(list)

    def visit(file: dict, path: tuple, value: dict) -> None:
        for name, child in value.items():
            json_type = json_types.get(type(child), "number")
            occurrences[file["batch_id"], ".".join((*path, name)), json_type].append(
                file["object_key"]
            )
            if isinstance(child, dict):
                visit(file, (*path, name), child)

    for file, _, _, element in scan(files, "events"):
        if isinstance(element, dict):
            visit(file, (), element)
    return [
        (*field, len(object_keys), len(set(object_keys)))
        for field, object_keys in occurrences.items()
    ]


def compute_coverage(files: list[dict]) -> list[tuple]:
    listed_ids = {
        str(get_integer_match_id(document))
        for *_, document in scan(files, "matches")
        if get_integer_match_id(document)
    }
    statuses = {"events": {}, "lineups": {}}
    for file in sorted(
        files, key=lambda file: parse_elements(file["payload"]) is not None
    ):
        status = "unreadable" if parse_elements(file["payload"]) is None else "ok"
        statuses.get(file["object_key"].partition("/")[0], {})[
            match_id_from_path(file["object_key"])
        ] = status
    match_ids = listed_ids.union(*statuses.values())
    return [
        (
            match_id,
            match_id in listed_ids,
            *(
                status_by_id.get(match_id, "missing")
                for status_by_id in statuses.values()
            ),
        )
        for match_id in match_ids
    ]
