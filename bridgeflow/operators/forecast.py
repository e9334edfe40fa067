"""Per-chain forecast of daily USD bridge volume from trend and sentiment.

Model, per source chain: ordinary least squares of the daily USD volume on
the day number and that day's sentiment score,

    volume(t) = a + b * t + c * score(t),

fitted over the chain's priced days. The forecast for the next ``horizon``
days carries the last known score forward. Chains with too few days fall back
to fewer terms (trend only, then the mean).

The daily series per chain is the chain-day mart (one row per chain and day),
so each group handed to ``applyInPandas`` is bounded by the number of days,
never by the number of transfers.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("source_chain", T.StringType()),
        T.StructField("forecast_date", T.DateType()),
        T.StructField("horizon_day", T.IntegerType()),
        T.StructField("forecast_volume_usd", T.DoubleType()),
        T.StructField("trend_per_day", T.DoubleType()),
        T.StructField("sentiment_coef", T.DoubleType()),
        T.StructField("fitted_days", T.IntegerType()),
        T.StructField("last_actual_date", T.DateType()),
    ]
)


def _fit_and_forecast(horizon: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        known = pdf.dropna(subset=["y"])
        chain = pdf["source_chain"].iloc[0]
        if known.empty:
            return pd.DataFrame(columns=[f.name for f in FORECAST_SCHEMA.fields])
        score = known["x"].astype(float)
        last_score = score.dropna().iloc[-1] if score.notna().any() else np.nan
        use_score = score.notna().all() and score.nunique() > 1 and len(known) >= 4
        use_trend = known["t"].nunique() > 1 and len(known) >= 2
        cols = [np.ones(len(known))]
        if use_trend:
            cols.append(known["t"].to_numpy(dtype=float))
        if use_score:
            cols.append(score.to_numpy())
        design = np.column_stack(cols)
        coef, *_ = np.linalg.lstsq(design, known["y"].to_numpy(dtype=float), rcond=None)
        intercept = coef[0]
        trend = coef[1] if use_trend else 0.0
        sent = coef[-1] if use_score else 0.0
        last_t = int(known["t"].max())
        last_date = known.loc[known["t"].idxmax(), "block_date"]
        rows = []
        for h in range(1, horizon + 1):
            t = last_t + h
            value = intercept + trend * t + (sent * last_score if use_score else 0.0)
            rows.append(
                {
                    "source_chain": chain,
                    "forecast_date": last_date + pd.Timedelta(days=h),
                    "horizon_day": h,
                    "forecast_volume_usd": float(value),
                    "trend_per_day": float(trend),
                    "sentiment_coef": float(sent) if use_score else None,
                    "fitted_days": int(len(known)),
                    "last_actual_date": last_date,
                }
            )
        return pd.DataFrame(rows)

    return run


def daily_volume_forecast(daily_by_chain: DataFrame, horizon: int = 7) -> DataFrame:
    """Forecast rows (chain, date, volume) for the ``horizon`` days after each chain's last day."""
    series = daily_by_chain.where(F.col("block_date").isNotNull() & F.col("source_chain").isNotNull()).select(
        "source_chain",
        "block_date",
        F.unix_date("block_date").alias("t"),
        F.col("total_volume_usd").alias("y"),
        F.col("fear_greed_score").cast("double").alias("x"),
    )
    return series.groupBy("source_chain").applyInPandas(_fit_and_forecast(horizon), FORECAST_SCHEMA)


# The pandas functions above run on executors; ship this module's code with
# them so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
