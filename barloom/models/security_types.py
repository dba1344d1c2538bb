"""Naive Bayes security type classifier, trained on name and symbol tokens from the labeled catalog.

The catalog is split into folds by symbol, and each fold is predicted by a model trained on the others.
This prevents label leakage, so a high-confidence mismatch suggests a wrong label. The model is stored
as a table of counts, so every term is used regardless of vocabulary size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    broadcast,
    col,
    explode,
    expr,
    lit,
    log,
    log1p,
    regexp_extract_all,
    sequence,
    when,
    zeroifnull,
)

from barloom.operators.joins import salted_lookup_join
from barloom.sources.scratch import checkpoint

NUM_FOLDS = 5
SMOOTHING = 0.1

# Name unigrams and bigrams (padded with an end token), the ETF flag, and the symbol suffix.
_TERMS = """array_distinct(concat(
    words,
    transform(words, (word, i) -> concat(word, ' ', coalesce(get(words, i + 1), '<end>'))),
    array(concat('<etf> ', coalesce(string(is_etf), '?')), concat('<suffix> ', regexp_extract(symbol, '-.?', 0)))
))"""


def predict(securities: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Return each entry's out-of-fold ``predicted_type`` and ``confidence``, or nulls if no other fold has a label."""
    words = regexp_extract_all(expr("lower(coalesce(name, ''))"), lit(r"\p{L}+|%"), 0)
    entries = securities.withColumn("words", words).selectExpr(
        "symbol",
        "security_type AS stored_type",
        f"{_TERMS} AS terms",
        f"pmod(xxhash64(symbol), {num_folds}) AS fold",
    )
    exploded_terms = checkpoint(
        entries.selectExpr("* EXCEPT (terms)", "posexplode(terms) AS (place, term)")
    )
    grouped_terms = exploded_terms.where("stored_type IS NOT NULL").groupBy(
        "term", "stored_type", "fold"
    )
    other_folds = explode(
        array_remove(sequence(lit(0).cast("long"), lit(num_folds - 1)), col("fold"))
    )
    # Each fold is trained only on the counts from the other folds.
    training_counts = grouped_terms.agg(
        expr("count(*) AS n"), expr("count_if(place = 0) AS entries")
    ).withColumn("fold", other_folds)
    # One row per type and fold. There are few types, so this is safe to collect.
    totals = checkpoint(
        training_counts.groupBy("fold", "stored_type").agg(
            *(F.sum(name).alias(name) for name in ("n", "entries"))
        )
    )
    types = sorted({row.stored_type for row in totals.collect()}) or [None]

    def sum_by_type(value: Column) -> Column:
        return array(
            *(
                F.sum(when(col("stored_type") == security_type, value))
                for security_type in types
            )
        )

    vocab_size = exploded_terms.select("term").distinct().count()
    priors = totals.groupBy("fold").agg(
        sum_by_type(log("entries")).alias("prior"),
        sum_by_type(log(col("n") / SMOOTHING + vocab_size)).alias("scale"),
    )
    term_counts = training_counts.groupBy("term", "fold").agg(
        sum_by_type(col("n")).alias("seen")
    )
    evidence = array(
        *(
            F.sum(log1p(zeroifnull(col("seen")[i]) / SMOOTHING))
            for i in range(len(types))
        )
    )
    scores = array(
        *(
            expr(f"prior[{i}] + evidence[{i}] - n_terms * scale[{i}]")
            for i in range(len(types))
        )
    )
    return (
        salted_lookup_join(exploded_terms, term_counts, ["term", "fold"], "symbol")
        .groupBy("symbol", "stored_type", "fold")
        .agg(evidence.alias("evidence"), expr("count(*) AS n_terms"))
        .join(broadcast(priors), "fold", "left")
        .withColumns(
            {
                "scores": scores,
                "best": array_max(scores),
                "types": lit(types).cast("array<string>"),
            }
        )
        .selectExpr(
            "symbol",
            "stored_type",
            "get(types, int(array_position(scores, best)) - 1) AS predicted_type",
            "try_divide(1, aggregate(array_compact(scores), 0D, (sum, x) -> sum + exp(x - best))) AS confidence",
        )
    )


def accuracy_by_type(predictions: DataFrame) -> DataFrame:
    """Return the entry count and out-of-fold accuracy for each stored type."""
    return (
        predictions.where("stored_type IS NOT NULL")
        .groupBy("stored_type")
        .agg(
            expr("count(*) AS n"),
            expr("avg(double(predicted_type <=> stored_type)) AS accuracy"),
        )
    )
