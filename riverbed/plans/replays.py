"""Replays that give past messages the reference data of their own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators.messages import decode_transactions
from riverbed.operators.sequence import running_aggregate
from riverbed.plans import sql_fragments as q
from riverbed.sources.tables import read_table
from riverbed.sources.topics import distinct_messages

#: Output columns and the cells they come from: table, family, qualifier.
ACCOUNT_CELLS = {
    "customer_name": ("customers", "info", "customerName"),
    "sex": ("customers", "info", "sex"),
    "age": ("customers", "info", "age"),
    "amount_cell": ("amounts", "info", "c0"),
}

# Transactions with the cells that were current when they arrived.
TXN_REPLAY_ENRICHMENT_SQL = (
    f'SELECT t.partition, t."offset", t.id, t."timestamp" AS arrived, {", ".join(f"{c}.value AS {c}" for c in ACCOUNT_CELLS)} '
    f"FROM {q.transactions()} t " + " ".join(
        f"ASOF LEFT JOIN (SELECT * FROM wide_cells WHERE table_name = '{table}' AND family = '{family}' "
        f"AND qualifier = '{qualifier}') {c} ON t.id = {c}.row_key AND epoch_ms(t.\"timestamp\") >= {c}.version"
        for c, (table, family, qualifier) in ACCOUNT_CELLS.items())
    + " WHERE t.obj AND t.id IS NOT NULL")


def cell_states(cells: DataFrame, columns: dict[str, tuple[str, str, str]]) -> DataFrame:
    """``id, version`` and the value of each column from that version on, for every version of a row key."""
    picked = [F.when((F.col("table_name") == table) & (F.col("family") == family) & (F.col("qualifier") == qualifier),
                     F.struct("value")) for table, family, qualifier in columns.values()]
    written = (cells.select(F.col("row_key").alias("id"), "version", *[p.alias(c) for p, c in zip(picked, columns)])
               .where(F.coalesce(*columns).isNotNull())
               .groupBy("id", "version").agg(*[F.max(c).alias(c) for c in columns]))
    so_far = Window.partitionBy("id").orderBy("version")
    return written.select("id", "version", *[F.last(c, ignorenulls=True).over(so_far)["value"].alias(c) for c in columns])


def enrich_as_of_arrival(txns: DataFrame, cells: DataFrame, columns: dict[str, tuple[str, str, str]] = ACCOUNT_CELLS) -> DataFrame:
    """Transactions with the cell values that were current when each arrived, so that reruns agree.

    Messages and cell versions are put in one order per account, and the latest version before each
    message is carried along it. A plain join on that version then fetches the values, so the work
    grows with messages plus versions, not with their pairs.
    """
    decoded = distinct_messages(decode_transactions(txns).select("topic", "partition", "offset", "timestamp", "id"))
    arrivals = decoded.where("id IS NOT NULL").select(
        "id", F.unix_millis("timestamp").alias("at"), F.lit(1).alias("turn"), "partition", "offset",
        F.unix_micros("timestamp").alias("arrived"))
    states = cell_states(cells, columns)
    nothing = F.lit(None)
    versions = states.select("id", F.col("version").alias("at"), F.lit(0).alias("turn"), nothing.cast("int").alias("partition"),
                             nothing.cast("bigint").alias("offset"), nothing.cast("bigint").alias("arrived"))
    latest = running_aggregate(arrivals.union(versions), ["at", "turn", "partition", "offset"],
                               F.when(F.col("turn") == 0, F.col("at")), "max", "version", keys=["id"])
    return (latest.where("turn = 1").join(states, ["id", "version"], "left")
            .select("partition", "offset", "id", F.timestamp_micros("arrived").alias("arrived"), *columns))


def txn_replay_enrichment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_as_of_arrival(read_table(spark, tables_dir, "txn_messages"), read_table(spark, tables_dir, "wide_cells"))
