"""Data-quality checks as DataFrames of failures.

Single checks return the violating rows or values. ``quality_report`` runs a
list of rules and returns one row per rule with its failure count and status;
all not-null rules of one model are answered by a single aggregation pass,
so the report costs one scan per model plus one small job per key rule.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bridgeflow import constants as K
from bridgeflow.functions.payload import is_json_object

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"


@dataclass(frozen=True)
class Rule:
    model: str
    column: str
    check: str
    values: tuple[str, ...] = ()
    severity: str = "error"


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)


def check_accepted_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Distinct non-NULL values not on the list (exact text), with their counts."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .count()
    )


def check_unique_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Composite keys (no NULL part) occurring more than once, with ``rows``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false; NULL passes."""
    return df.where(~predicate)


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no parent ``key``."""
    keys = parent.select(F.col(key).alias("_parent_key")).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, child[col] == keys["_parent_key"], "left_anti")


def staging_rules() -> list[Rule]:
    """The declared checks of the staging models."""
    rules = [
        Rule("stg_transfers", c, NOT_NULL)
        for c in (
            "tx_hash",
            "log_index",
            "block_time",
            "block_date",
            "source_chain",
            "sending_asset_id",
            "is_native_token",
            "bridge_name",
        )
    ]
    rules.append(Rule("stg_transfers", "source_chain", ACCEPTED_VALUES, K.ACCEPTED_CHAINS))
    rules += [
        Rule("stg_token_prices", c, NOT_NULL)
        for c in ("chain", "token_address", "price_date", "price_usd", "decimals")
    ]
    rules += [Rule("stg_eur_rates", c, NOT_NULL) for c in ("rate_date", "usd_to_eur")]
    rules.append(Rule("stg_eur_rates", "rate_date", UNIQUE))
    rules += [
        Rule("stg_fear_greed", c, NOT_NULL)
        for c in ("fear_greed_date", "fear_greed_score", "fear_greed_label")
    ]
    rules.append(Rule("stg_fear_greed", "fear_greed_date", UNIQUE))
    rules.append(Rule("stg_fear_greed", "fear_greed_label", ACCEPTED_VALUES, K.SENTIMENT_LABELS))
    return rules


def mart_rules() -> list[Rule]:
    """The declared checks of the fact and the three daily marts."""
    rules = [
        Rule("fct_transfers_enriched", c, NOT_NULL)
        for c in (
            "tx_hash",
            "log_index",
            "block_time",
            "block_date",
            "source_chain",
            "sending_asset_id",
            "is_native_token",
            "bridge_name",
        )
    ]
    rules.append(Rule("fct_transfers_enriched", "volume_usd", NOT_NULL, severity="warn"))
    for model, dim in (
        ("agg_daily_volume_by_chain", "source_chain"),
        ("agg_daily_volume_by_bridge", "bridge_name"),
        ("agg_daily_volume_by_integrator", "integrator"),
    ):
        rules += [Rule(model, c, NOT_NULL) for c in (dim, "block_date", "transfer_count")]
    return rules


def declared_rules() -> list[Rule]:
    """All 40 declared checks, staging first."""
    return staging_rules() + mart_rules()


def _rule_failures(model: str, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Failure counts of one model's rules, as (model, column_name, check, failures)."""
    parts: list[DataFrame] = []
    not_null = [r for r in rules if r.check == NOT_NULL]
    if not_null:
        counts = df.agg(
            *[F.count(F.when(F.col(r.column).isNull(), F.lit(1))).alias(f"_{i}") for i, r in enumerate(not_null)]
        )
        stack = ", ".join(f"'{r.column}', `_{i}`" for i, r in enumerate(not_null))
        parts.append(
            counts.select(F.expr(f"stack({len(not_null)}, {stack}) as (column_name, failures)")).select(
                F.lit(model).alias("model"),
                "column_name",
                F.lit(NOT_NULL).alias("check"),
                F.col("failures").cast("bigint").alias("failures"),
            )
        )
    for r in rules:
        if r.check == UNIQUE:
            failing = check_unique(df, r.column)
        elif r.check == ACCEPTED_VALUES:
            failing = check_accepted_values(df, r.column, r.values)
        else:
            continue
        parts.append(
            failing.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(model).alias("model"),
                F.lit(r.column).alias("column_name"),
                F.lit(r.check).alias("check"),
                F.col("failures").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(models: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: failures and PASS, WARN (warn-severity) or ERROR."""
    by_model: dict[str, list[Rule]] = {}
    for r in rules:
        by_model.setdefault(r.model, []).append(r)
    parts = [_rule_failures(m, models[m], rs) for m, rs in by_model.items()]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    warn = [(r.model, r.column, r.check) for r in rules if r.severity == "warn"]
    is_warn = F.lit(False)
    for m, c, ch in warn:
        is_warn = is_warn | ((F.col("model") == m) & (F.col("column_name") == c) & (F.col("check") == ch))
    status = F.when(F.col("failures") == 0, F.lit("PASS")).when(is_warn, F.lit("WARN")).otherwise(F.lit("ERROR"))
    return report.select("model", "column_name", "check", "failures", status.alias("status"))


# Row-level validation ------------------------------------------------------

def first_failed_rule(payload_ok: Column, accepted_chains: Sequence[str] = K.ACCEPTED_CHAINS) -> Column:
    """The first staging rule a staged row fails, or NULL when it passes all (over staged columns)."""
    return (
        F.when(~payload_ok, F.lit("payload unparsable"))
        .when(F.col("block_date").isNull(), F.lit("block_date missing"))
        .when(F.col("source_chain").isNull(), F.lit("source_chain missing"))
        .when(~F.col("source_chain").isin(list(accepted_chains)), F.lit("source_chain not accepted"))
        .when(F.col("sending_asset_id").isNull(), F.lit("sending_asset_id missing"))
        .when(F.col("bridge_name").isNull(), F.lit("bridge_name missing"))
    )


def payload_ok_column() -> Column:
    return is_json_object("bridgeData")


# Freshness -----------------------------------------------------------------

def check_freshness(
    spark: SparkSession,
    newest: Mapping[str, tuple[DataFrame, Column, float]],
    as_of: _dt.datetime,
) -> DataFrame:
    """One row per source: newest instant, age in hours and fresh/stale status.

    ``newest`` maps a source name to (table, instant column, max age hours).
    """
    from bridgeflow.functions.dates import utc_instant

    as_of_col = utc_instant(as_of)
    parts = []
    for name, (df, ts, max_age) in newest.items():
        parts.append(
            df.agg(F.max(ts).alias("newest")).select(
                F.lit(name).alias("source"), "newest", F.lit(float(max_age)).alias("max_age_hours")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = (F.unix_micros(as_of_col) - F.unix_micros(F.col("newest"))) / F.lit(3_600_000_000.0)
    return out.select(
        "source",
        "newest",
        age.alias("age_hours"),
        "max_age_hours",
        F.when(F.col("newest").isNull() | (age > F.col("max_age_hours")), F.lit("stale"))
        .otherwise(F.lit("fresh"))
        .alias("status"),
    )


# Reconciliation ------------------------------------------------------------

def reconcile(fact: DataFrame, marts: Mapping[str, DataFrame], rel_tol: float = 1e-9) -> DataFrame:
    """Row count and USD volume of each mart against the fact."""
    # One summary row for the fact and one per mart; the fact's figures are
    # spread to the mart rows by a window over this four-row table.
    summary = fact.agg(
        F.lit(None).cast("string").alias("mart"),
        F.count(F.lit(1)).cast("bigint").alias("_rows"),
        F.sum("volume_usd").alias("_usd"),
    )
    for name, mart in marts.items():
        summary = summary.unionByName(
            mart.agg(
                F.lit(name).alias("mart"),
                F.sum("transfer_count").cast("bigint").alias("_rows"),
                F.sum("total_volume_usd").alias("_usd"),
            )
        )
    everything = Window.partitionBy()
    is_fact = F.col("mart").isNull()
    joined = summary.select(
        "mart",
        F.max(F.when(is_fact, F.col("_rows"))).over(everything).alias("fact_rows"),
        F.max(F.when(is_fact, F.col("_usd"))).over(everything).alias("fact_volume_usd"),
        F.col("_rows").alias("mart_transfer_count"),
        F.col("_usd").alias("mart_volume_usd"),
    ).where(~is_fact)
    fv, mv = F.col("fact_volume_usd"), F.col("mart_volume_usd")
    vol_ok = (fv.isNull() & mv.isNull()) | (
        fv.isNotNull() & mv.isNotNull() & (F.abs(fv - mv) <= F.lit(rel_tol) * F.greatest(F.abs(fv), F.abs(mv)))
    )
    balanced = (F.col("fact_rows") == F.coalesce(F.col("mart_transfer_count"), F.lit(0))) & vol_ok
    return joined.select(
        "mart",
        F.col("fact_rows").cast("bigint").alias("fact_rows"),
        "mart_transfer_count",
        "fact_volume_usd",
        "mart_volume_usd",
        balanced.alias("balanced"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count and share of every column, in one aggregation pass."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_{i}") for i, c in enumerate(cols)],
    )
    stack = ", ".join(f"'{c}', `_{i}`" for i, c in enumerate(cols))
    long = counts.select("_rows", F.expr(f"stack({len(cols)}, {stack}) as (column_name, nulls)"))
    return long.select(
        "column_name",
        F.col("_rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.when(F.col("_rows") > 0, F.col("nulls") / F.col("_rows")).alias("null_share"),
    )
