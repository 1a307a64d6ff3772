"""History of each district's seat holder across elections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hustings.plans.features.candidacies import join_candidacies
from hustings.plans.loading.typed import TypedTables
from hustings.sources.workspace import materialize

RACE_KEY = ["code_circonscription", "annee_election"]


def district_seat_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each race with its winner, the district's previous winner, and the seat change.

    A race has a winner only if exactly one person is flagged as such. ``seat_change`` is
    ``reelected``, ``held`` by the same party under its current name, ``gained``, or ``unknown``.
    ``n_false_incumbents`` counts people flagged as incumbents who did not win the previous race.
    """
    candidacies = join_candidacies(
        TypedTables(spark, input_dir), "code_circonscription"
    )
    win_expr = "IF(resultat_election, struct(candidacy_id, id_candidat, nom_derniere_election), NULL)"
    race_candidates = materialize(
        candidacies.dropna(subset="code_circonscription")
        .groupBy(*RACE_KEY, "id_candidat")
        .agg(
            F.expr(f"min({win_expr}) AS win"),
            F.bool_or("sortant").alias("is_incumbent"),
        )
    )
    winner = F.when(F.count("win") == 1, F.min("win"))
    races = race_candidates.groupBy(RACE_KEY).agg(
        F.count("*").alias("n_candidates"),
        F.count("win").alias("n_winners"),
        winner["id_candidat"].alias("winner_id"),
        winner["nom_derniere_election"].alias("winner_party"),
        F.count_if("is_incumbent").alias("n_incumbents"),
    )
    district_window = Window.partitionBy("code_circonscription").orderBy(
        "annee_election"
    )
    lag_columns = {
        "previous_year": F.lag("annee_election").over(district_window),
        "previous_winner_id": F.lag("winner_id").over(district_window),
        "previous_party": F.lag("winner_party").over(district_window),
    }
    incumbents = race_candidates.filter("is_incumbent").selectExpr(
        *RACE_KEY, "id_candidat AS previous_winner_id", "1 AS n_true"
    )
    history = races.withColumns(lag_columns).join(
        incumbents, [*RACE_KEY, "previous_winner_id"], "left"
    )
    return history.selectExpr(
        *races.drop("n_incumbents").columns,
        *lag_columns,
        """CASE WHEN winner_id = previous_winner_id THEN 'reelected'
                WHEN winner_party = previous_party THEN 'held'
                WHEN winner_party != previous_party THEN 'gained'
                ELSE 'unknown' END AS seat_change""",
        """IF(previous_winner_id IS NULL, NULL, n_incumbents - coalesce(n_true, 0))
           AS n_false_incumbents""",
    )
