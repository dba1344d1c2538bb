"""Predefined pipelines over a data directory. Pipelines that write use their own isolated store."""

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from barloom.indicators.sets import Lookbacks
from barloom.loading import loads
from barloom.plans import status
from barloom.settings import AS_OF, DAILY, INTERVALS
from barloom.sources import schemas
from barloom.sources.dataset import daily_bars, read_table, create_working_copy
from barloom.sources.scratch import checkpoint, create_work_folder
from barloom.sources.store import Store

log = logging.getLogger(__name__)

SHORT_TERM_LOOKBACKS = Lookbacks(
    rsi=7,
    roc=(10, 60, 120),
    bollinger_width=3,
    atr=10,
    stochastic=21,
    stochastic_smoothing=5,
    price_range=126,
    ema=(8, 12, 21, 26),
    macd_fast=8,
    macd_slow=21,
    macd_signal=5,
)
_COMPARED_COLUMNS = (
    "sma_200",
    "rsi_7",
    "roc_10",
    "bb_upper",
    "bb_lower",
    "atr_10",
    "stoch_k",
    "stoch_d",
    "hi_126",
    "lo_126",
)

LATEST_ROW_PER_VIEW = " UNION ALL ".join(
    f"""SELECT :stage AS stage, '{view}' AS view_name, symbol, count(*) AS n_bars,
               CAST(max({time_col}) AS TIMESTAMP_NTZ) AS last_bar,
               max_by({price_col}, {time_col}) AS last_price, max_by({average_col}, {time_col}) AS last_average
        FROM {view} GROUP BY symbol""" for view, time_col, price_col, average_col in ()
)
