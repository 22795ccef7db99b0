"""Column expressions for match ids, URLs and object keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MATCH_LIST_KEY = r"\Amatches/competition_id=(-?\d+)/season_id=(-?\d+)/matches\.json\z"


def match_id_from_path(path: Column | str, extension: str = ".json") -> Column:
    """Extract the match id: the last path segment with every occurrence of ``extension`` removed."""
    return F.replace(F.substring_index(path, "/", -1), F.lit(extension), F.lit(""))


def join_url(base_url: str, path: Column | str) -> Column:
    """Join ``base_url`` and ``path`` with exactly one slash."""
    return F.concat(
        F.lit(base_url.rstrip("/") + "/"), F.regexp_replace(path, "^/+", "")
    )


def decode_uri(uri: Column | str) -> Column:
    """Decode the percent-encoding Spark applies to file paths. Plus signs are preserved, not decoded as spaces."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def match_list_path(competition_id: Column | str, season_id: Column | str) -> Column:
    """Build the source URL path for a season's match list."""
    return F.format_string("matches/%d/%d.json", competition_id, season_id)


def match_list_key(competition_id: Column | str, season_id: Column | str) -> Column:
    """Build the bronze object key for a season's match list."""
    return F.format_string(
        "matches/competition_id=%d/season_id=%d/matches.json", competition_id, season_id
    )


def parse_match_list_key(object_key: Column | str) -> dict[str, Column]:
    """Extract ``competition_id`` and ``season_id`` from a match list's object key; both are null for any other key."""
    return {
        "competition_id": F.regexp_extract(object_key, _MATCH_LIST_KEY, 1).try_cast(
            "bigint"
        ),
        "season_id": F.regexp_extract(object_key, _MATCH_LIST_KEY, 2).try_cast(
            "bigint"
        ),
    }
