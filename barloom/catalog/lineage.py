"""Infer ticker changes from security names that are delisted and soon relisted under a new symbol."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barloom.operators.graph import resolve_chains
from barloom.operators.joins import salted_lookup_join

MAX_GAP_DAYS = 7


def find_successors(
    securities: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Map each inactive ``symbol`` to its ``successor``, the next listing with its name and a later ``last_seen``.

    Many rows may share a name, so this avoids a many-to-many self-join. Each listing is exploded over
    a predecessor's possible end dates, then reduced to a lookup of the earliest candidate per name and date.
    """
    successor_lookup = (
        securities.where("name IS NOT NULL")
        .selectExpr(
            "name",
            "symbol",
            "first_seen",
            "last_seen",
            f"explode(sequence(1, {max_gap_days})) AS pause",
        )
        .selectExpr("*", "date_sub(first_seen, pause) AS ended")
        .where("last_seen > ended")
        .groupBy("name", "ended")
        .agg(expr("min(struct(first_seen, symbol)).symbol AS successor"))
    )
    delisted = securities.where("NOT is_active").selectExpr(
        "symbol", "name", "last_seen AS ended"
    )
    matched = salted_lookup_join(
        delisted, successor_lookup, ["name", "ended"], "symbol"
    )
    return matched.where("successor IS NOT NULL").select("symbol", "successor")


def resolve_current_symbols(securities: DataFrame) -> DataFrame:
    """Resolve each symbol to its current ticker and count the ticker changes between them."""
    resolved = resolve_chains(
        find_successors(securities).toDF("node", "target")
    ).withColumnRenamed("node", "symbol")
    return securities.join(resolved, "symbol", "left").selectExpr(
        "symbol",
        "coalesce(target, symbol) AS current_symbol",
        "coalesce(steps, 0) AS n_changes",
    )
