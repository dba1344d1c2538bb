"""Walk-forward backtest: each quarter, trade the symbol's best-performing moving-average rule to date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trunc

from barloom.functions.numbers import double
from barloom.operators.series import BY_DATE, apply_calculations, merge_steps
from barloom.operators.trailing import trailing_sum
from barloom.research.returns import filter_priced_bars

# Tolerance for comparing means and totals, so floating-point error does not affect signals or rule selection.
_TOLERANCE = 1e-9


def backtest(
    bars: DataFrame,
    fast: Sequence[int] = (5, 10, 20, 50),
    slow: Sequence[int] = (20, 50, 100, 200),
    min_training_bars: int = 126,
) -> DataFrame:
    """Select a rule per symbol and quarter from all prior bars, and compare its log return with buy-and-hold.

    A rule is long for a bar if the ``fast`` moving average was above the ``slow`` one on the previous bar.
    Ties go to the rule with the shortest windows. All rules are evaluated together after a single shuffle.
    """
    rules = [
        (fast_len, slow_len)
        for slow_len in sorted(slow)
        for fast_len in sorted(fast)
        if fast_len < slow_len
    ]
    training_window = "OVER (PARTITION BY symbol ORDER BY quarter_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    rule_structs = ", ".join(
        f"struct({fast_len} AS fast, {slow_len} AS slow, sum(gain_{n}) {training_window} AS train, held_{n} AS held, gain_{n} AS test)"
        for n, (fast_len, slow_len) in enumerate(rules)
    )
    best_rule_expr = f"filter(records, rule -> rule.train >= array_max(records.train) - {double(_TOLERANCE)})[0] AS chosen"
    return (
        _aggregate_by_quarter(bars, rules)
        .selectExpr(
            "*",
            f"array({rule_structs}) AS records",
            f"sum(n_bars) {training_window} AS n_earlier",
        )
        .where(f"n_earlier >= {min_training_bars}")
        .selectExpr("*", best_rule_expr)
        .selectExpr(
            *(
                "symbol",
                "quarter_start",
                "chosen.fast",
                "chosen.slow",
                "chosen.train AS train_gain",
            ),
            *(
                "n_bars",
                "chosen.held AS n_held",
                "chosen.test AS test_gain",
                "hold_gain",
            ),
        )
    )


def _aggregate_by_quarter(bars: DataFrame, rules: list[tuple[int, int]]) -> DataFrame:
    """Aggregate tradable bars by symbol and quarter, with ``held_<n>`` and ``gain_<n>`` for each rule index n."""
    lengths = sorted({length for rule in rules for length in rule})
    rolling_sums = {
        length: trailing_sum(BY_DATE, "adj_close", length, "price_sum")
        for length in lengths
    }
    signals = {
        f"holds_{n}": BY_DATE.lag(
            f"_mean_{fast_len} > {double(1 + _TOLERANCE)} * _mean_{slow_len}"
        )
        for n, (fast_len, slow_len) in enumerate(rules)
    }
    steps = [
        *merge_steps(*(rolling_sum.blocks for rolling_sum in rolling_sums.values())),
        {
            f"_mean_{length}": f"{rolling_sum.value} / {length}"
            for length, rolling_sum in rolling_sums.items()
        },
        {
            **signals,
            "gain": f"ln(adj_close / {BY_DATE.lag('adj_close')})",
            "bar_no": f"row_number() {BY_DATE.ordered}",
        },
    ]
    tradable_df = apply_calculations(
        BY_DATE.spread(filter_priced_bars(bars)), steps
    ).where(f"bar_no > {lengths[-1]}")
    return tradable_df.groupBy(
        "symbol", trunc("date", "quarter").alias("quarter_start")
    ).agg(
        expr("count(*) AS n_bars"),
        expr("sum(gain) AS hold_gain"),
        *(expr(f"count_if(holds_{n}) AS held_{n}") for n in range(len(rules))),
        *(expr(f"sum(if(holds_{n}, gain, 0D)) AS gain_{n}") for n in range(len(rules))),
    )
