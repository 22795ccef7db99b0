"""SQL fragments shared by several queries."""

MATCH_ID = "replace(regexp_extract(source_file, '[^/]*$'), '.json', '')"

EVENTS = f"""(
    SELECT {MATCH_ID} AS match_id, e.type.name AS kind, e.team.name AS team, e.player.name AS passer,
           e.pass.recipient.name AS recipient, e.pass.outcome IS NULL AS no_outcome,
           e.* EXCLUDE (source_file, type, team, player)
    FROM match_events e)"""

COMPLETED = f"(SELECT * FROM {EVENTS} WHERE kind = 'Pass' AND no_outcome)"

COUNTS = f"(SELECT match_id, passer, recipient, team, count(*) AS pass_count FROM {COMPLETED} GROUP BY ALL)"

FACTS = f"""(
    SELECT * FROM {COUNTS} WHERE passer IS NOT NULL AND recipient IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, passer, recipient
                               ORDER BY pass_count DESC, team DESC NULLS LAST) = 1)"""

METADATA = """(
    SELECT match_id, match_date, d.competition.competition_name AS competition, d.season.season_name AS season,
           d.home_team.home_team_name AS home_team, d.away_team.away_team_name AS away_team,
           coalesce(d.home_team.managers, []) AS home_team_managers,
           coalesce(d.away_team.managers, []) AS away_team_managers
    FROM match_docs d WHERE match_id <> 0
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY source_file DESC, doc_index DESC) = 1)"""

MATCH_COLUMNS = "match_id, match_date, competition, season, home_team, away_team"

MANAGER_NAMES = """[manager.name FOR manager IN home_team_managers] AS home_managers,
                   [manager.name FOR manager IN away_team_managers] AS away_managers"""

FACTS_WITH_MATCH = """(
    SELECT f.*, m.match_date, m.competition, m.season
    FROM stored_facts f LEFT JOIN stored_matches m ON f.match_id = m.match_id::VARCHAR)"""


def zone_sql(point: str, cell_size: int) -> str:
    """Build SQL for a point's grid zone, or null if off the pitch. ``cell_size`` must divide the pitch evenly."""
    x_cells = 120 // cell_size
    y_cells = 80 // cell_size
    return f"""
        CASE WHEN {point}[1] BETWEEN 0 AND 120 AND {point}[2] BETWEEN 0 AND 80
             THEN least(floor({point}[1] / {cell_size}), {x_cells - 1}) * {y_cells}
                  + least(floor({point}[2] / {cell_size}), {y_cells - 1}) END::INTEGER"""


def pagerank_sql(edges_sql: str) -> str:
    """Build SQL for PageRank per network and player, given a SELECT of network, passer, recipient and pass_count."""
    iteration_ctes = "".join(f""", scores{step + 1} AS MATERIALIZED (
            SELECT p.network, p.player, 0.15 + 0.85 * coalesce(sum(s.pagerank * e.share), 0) AS pagerank
            FROM scores0 p
            LEFT JOIN shares e ON e.network = p.network AND e.recipient = p.player
            LEFT JOIN scores{step} s ON s.network = e.network AND s.player = e.passer
            GROUP BY p.network, p.player)""" for step in range(20))
    return f"""(
        WITH shares AS MATERIALIZED (
            SELECT *, pass_count / sum(pass_count) OVER (PARTITION BY network, passer) AS share FROM ({edges_sql})),
        scores0 AS MATERIALIZED (
            SELECT DISTINCT network, unnest([passer, recipient]) AS player, 0.15::DOUBLE AS pagerank FROM shares)
        {iteration_ctes}
        SELECT * FROM scores20)"""
