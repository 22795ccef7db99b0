"""Data quality checks for incoming events and stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passnet.functions import events as event
from passnet.operators.keys import key_violations
from passnet.operators.matches import select_with_string_id, match_metadata
from passnet.operators.merge import action_counts, classify_changes
from passnet.operators.passes import completed_passes, pass_counts
from passnet.operators.players import explode_players
from passnet.operators.skew import join_aggregate_skew_safe
from passnet.schemas import FACT_COLUMNS, FACT_KEY
from passnet.scratch import materialize


def compute_event_quality_metrics(events: DataFrame) -> DataFrame:
    """Count the duplicates, missing names and misspelt event types that distort each match's pass counts."""
    is_completed = event.is_completed_pass()
    event_type = F.col("type.name")
    passer = F.col("player.name")
    recipient = F.col("pass.recipient.name")
    return events.groupBy(event.match_id()).agg(
        F.count("*").alias("event_rows"),
        (F.count("*") - F.count_distinct("event_id")).alias("repeated_rows"),
        F.count_if(is_completed).alias("completed"),
        F.count_if(is_completed & (passer.isNull() | recipient.isNull())).alias(
            "unnamed"
        ),
        F.count_if(is_completed & F.col("team.name").isNull()).alias("teamless"),
        F.count_if(is_completed & (passer == recipient)).alias("self_passes"),
        F.count_if(~event.is_pass() & (F.lower(F.trim(event_type)) == "pass")).alias(
            "misspelt_type"
        ),
    )


def find_incoming_key_violations(events: DataFrame, documents: DataFrame) -> DataFrame:
    """Find incoming keys that violate the key constraints of their ``target``: 'facts', 'matches' or 'players'.

    Player names are reported in the ``passer`` column.
    """
    counts = materialize(pass_counts(events))
    player_teams = (
        counts.select(explode_players(), "team")
        .distinct()
        .withColumnRenamed("player", "passer")
    )
    fact_violations = key_violations(counts, FACT_KEY).withColumn(
        "target", F.lit("facts")
    )
    match_violations = key_violations(
        select_with_string_id(documents), ["match_id"]
    ).withColumn("target", F.lit("matches"))
    player_violations = key_violations(player_teams, ["passer"]).withColumn(
        "target", F.lit("players")
    )
    violations = fact_violations.unionByName(
        match_violations, allowMissingColumns=True
    ).unionByName(player_violations, allowMissingColumns=True)
    return violations.select("target", *FACT_KEY, "violation", "row_count")


def find_fact_changes(
    existing_facts: DataFrame, incoming_facts: DataFrame
) -> DataFrame:
    """Return the facts that an upsert would insert or update, with their old and new values."""
    changes = classify_changes(existing_facts, incoming_facts, FACT_KEY, "left")
    return changes.filter(F.col("action") != "unchanged").select(
        *FACT_KEY,
        "action",
        F.col("old.team").alias("old_team"),
        F.col("old.pass_count").alias("old_count"),
        F.col("new.team").alias("new_team"),
        F.col("new.pass_count").alias("new_count"),
    )


def count_metadata_changes(
    existing_matches: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count the ``matches`` that upserting ``documents`` would insert, update, find unchanged or leave untouched."""
    return action_counts(
        classify_changes(
            existing_matches, match_metadata(documents).drop("revision"), ["match_id"]
        ),
        "matches",
    )


def find_name_conflicts(events: DataFrame, lineups: DataFrame) -> DataFrame:
    """Find player (ID, name) pairs where the name maps to multiple IDs or the ID maps to multiple names."""
    player_records = events.select(
        "player_id", F.col("player.name").alias("player"), F.lit(1).alias("events")
    ).union(lineups.select("player_id", "player_name", F.lit(0)))
    id_name_pairs = materialize(
        player_records.dropna()
        .groupBy("player_id", "player")
        .agg(F.sum("events").alias("event_rows"))
    )
    pairs_with_counts = id_name_pairs
    for key_column, count_column in (
        ("player", "ids_of_name"),
        ("player_id", "names_of_id"),
    ):
        duplicate_keys = (
            id_name_pairs.groupBy(key_column)
            .agg(F.count("*").alias(count_column))
            .filter(F.col(count_column) > 1)
        )
        pairs_with_counts = join_aggregate_skew_safe(
            pairs_with_counts, duplicate_keys, [key_column], "left"
        ).fillna({count_column: 1})
    conflicts = pairs_with_counts.filter(F.greatest("ids_of_name", "names_of_id") > 1)
    return conflicts.select(
        "player_id", "player", "ids_of_name", "names_of_id", "event_rows"
    )


def find_stale_facts(facts: DataFrame, events: DataFrame) -> DataFrame:
    """Find facts of re-ingested matches that no longer have a matching completed pass. Upserts never delete them."""
    reingested_match_facts = join_aggregate_skew_safe(
        facts, events.select(event.match_id()).distinct(), ["match_id"], "left_semi"
    )
    incoming_keys = completed_passes(events).select(*FACT_KEY).distinct()
    return reingested_match_facts.join(
        incoming_keys, list(FACT_KEY), "left_anti"
    ).select(*FACT_COLUMNS)


def reconcile(facts: DataFrame, matches: DataFrame, players: DataFrame) -> DataFrame:
    """Find matches and players that are referenced by facts but missing from their dimension table, and vice versa."""

    def find_mismatches(
        fact_keys: DataFrame,
        dimension_keys: DataFrame,
        missing_label: str,
        unreferenced_label: str,
    ) -> DataFrame:
        fact_counts = (
            fact_keys.toDF("subject")
            .groupBy("subject")
            .agg(F.count("*").alias("fact_rows"))
        )
        joined = fact_counts.join(
            dimension_keys.toDF("subject").withColumn("stored", F.lit(True)),
            "subject",
            "full",
        )
        mismatch_type = F.when(F.col("stored").isNull(), missing_label).when(
            F.col("fact_rows").isNull(), unreferenced_label
        )
        return (
            joined.select(mismatch_type.alias("problem"), "subject", "fact_rows")
            .dropna(subset="problem")
            .fillna(0)
        )

    match_ids = facts.select("match_id")
    player_names = facts.select(explode_players())
    match_mismatches = find_mismatches(
        match_ids,
        select_with_string_id(matches),
        "facts_without_match",
        "match_without_facts",
    )
    player_mismatches = find_mismatches(
        player_names, players.select("player"), "unknown_player", "player_without_facts"
    )
    return match_mismatches.unionByName(player_mismatches)
