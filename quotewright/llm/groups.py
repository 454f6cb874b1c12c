"""Skew-tolerant helpers for joining group aggregates back to their rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewright.functions.columns import aggregate, extend, comma_separated, project
from quotewright.settings import SHUFFLE_PARTITIONS, Setting
from quotewright.sources.scratch import materialise_to_parquet

# Groups with more rows than this are salted across several tasks when joined.
SALT_ROWS = Setting("spark.quotewright.llm.saltRows", 1_000)

# Maximum number of groups to salt, largest first. Any group past this limit holds less than 1/4096 of the rows.
_MAX_SALTED_GROUPS = 4_096

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back, cleaning up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialise_to_parquet(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def merge_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with the corpus, so the plan is the same at every scale."""
    return left.join(right.hint("merge"), on, how)


def with_group_totals(
    df: DataFrame,
    key: str | list[str],
    salt_by: str,
    having: str = "true",
    **totals: str,
) -> DataFrame:
    """Return the rows of each group that satisfies `having`, with `group_size` and the named aggregates added.

    Unlike a window, this aggregates before the shuffle and does not need a whole group in one partition.
    It scans `df` twice.
    """
    groups_df = materialize(
        aggregate(df, _key_columns(key), group_size="count(*)", **totals).filter(having)
    )
    return salted_join(df, groups_df, key, salt_by)


def salted_join(
    df: DataFrame, groups_df: DataFrame, key: str | list[str], salt_by: str
) -> DataFrame:
    """Join `df` to a materialized table with one row per key, whose `group_size` is that key's row count in `df`.

    Rows with skewed keys are salted by hashing the `salt_by` expression.
    """
    spark = df.sparkSession
    rows_per_salt = SALT_ROWS.of(spark)
    key_hash = f"xxhash64({comma_separated(_key_columns(key))})"
    skewed_keys_df = project(
        groups_df.filter(f"group_size > {rows_per_salt}"), key_hash, "group_size"
    )
    group_sizes = dict(
        skewed_keys_df.orderBy(F.desc("group_size")).take(_MAX_SALTED_GROUPS)
    )
    if not group_sizes:
        return merge_join(df, groups_df, key)
    max_salts = SHUFFLE_PARTITIONS.of(spark)
    values = comma_separated(
        f"({hash_value}L, {min(-(-size // rows_per_salt), max_salts)})"
        for hash_value, size in group_sizes.items()
    )
    salt_counts_df = F.broadcast(
        spark.sql(f"SELECT * FROM VALUES {values} AS salts(_hashed, _salts)")
    )

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = extend(input_df, _hashed=key_hash).join(
            salt_counts_df, "_hashed", "left"
        )
        return extend(joined_df, _salt=salt_expr).drop("_hashed", "_salts")

    salted_df = add_salt(df, f"pmod(hash({salt_by}), coalesce(_salts, 1))")
    replicated_groups_df = add_salt(
        groups_df, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    return merge_join(
        salted_df, replicated_groups_df, [*_key_columns(key), "_salt"]
    ).drop("_salt")


def _key_columns(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else key
