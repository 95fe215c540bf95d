"""Track the version history of each file name across sweeps (scans) of a landing directory.

Deduplicating by content cannot identify the current version, because a sender may roll back a bad
archive to an earlier one. Instead, the state holds the latest digest for each name, and every change
counts as a delivery. State size scales with the number of names, not the number of overwrites.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from isotach.sources.parts import period_partition_expr
from isotach.sources.store import Store

NAME = ["folder", "name"]
SEQUENCE = ["sweep", "turn"]
SWEEPS_PER_PARTITION = 1_000


def detect_version_changes(current_df: DataFrame, recovered_df: DataFrame) -> DataFrame:
    """Filter ``current_df``, a stream of each sweep's files, to those whose ``version`` changed.

    Rows in ``recovered_df`` come from an interrupted attempt at the sweep and are ordered first. A
    file can therefore change more than once per sweep, and ``turn`` numbers those changes from 0.
    """

    def update_version_state(
        _, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        versions_pdf = pd.concat(batches, ignore_index=True).sort_values(
            ["turn", "version"]
        )
        versions_pdf = versions_pdf.drop_duplicates("version", keep="last")
        if state.exists and state.get[0] == versions_pdf["version"].iloc[0]:
            versions_pdf = versions_pdf.iloc[1:]
        if len(versions_pdf):
            state.update((versions_pdf["version"].iloc[-1],))
            yield versions_pdf.assign(turn=range(len(versions_pdf)))

    combined_df = recovered_df.withColumn("turn", F.lit(0)).union(
        current_df.withColumn("turn", F.lit(1))
    )
    return combined_df.groupBy(NAME).applyInPandasWithState(
        update_version_state,
        combined_df.schema,
        "version string",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def log_deliveries(store: Store, changes_df: DataFrame, sweep_id: int) -> None:
    """Commit a sweep's stored changes to the ``deliveries`` table.

    A retried sweep starts from the same state but may find different files. Its rows replace those
    of the previous attempt, so the table's latest entries always match the streaming state.
    """
    sweep_col = F.lit(sweep_id).cast("long").alias("sweep")
    deliveries_df = changes_df.select(
        *NAME, sweep_col, "turn", "version", "md5", "size"
    )
    if store.notes.get("logged_sweep") == sweep_id:
        store.upsert(
            "deliveries",
            deliveries_df,
            ["sweep"],
            store.spark.range(1).select(sweep_col),
        )
    elif "deliveries" in store and deliveries_df.isEmpty():
        return
    else:
        store.append(
            "deliveries",
            deliveries_df,
            period_partition_expr(store.spark, f"sweep div {SWEEPS_PER_PARTITION}"),
        )
    store.notes["logged_sweep"] = sweep_id
    store.commit()


def read_delivery_history(spark: SparkSession, store_path: str) -> DataFrame:
    """Return the logged deliveries with each file's ``previous_md5`` and ``change`` type.

    ``change`` is ``first``, ``new``, or ``returned`` if the file reverted to an earlier version.
    ``replaced_in`` is the sweep that superseded the delivery, or null for the latest one. Deleting
    a file leaves its latest delivery unchanged.
    """
    name_window = Window.partitionBy(NAME).orderBy(SEQUENCE)
    version_window = Window.partitionBy(*NAME, "version").orderBy(SEQUENCE)
    change_type = (
        F.when(F.row_number().over(name_window) == 1, "first")
        .when(F.row_number().over(version_window) == 1, "new")
        .otherwise("returned")
    )
    history_columns = {
        "previous_md5": F.lag("md5").over(name_window),
        "change": change_type,
        "replaced_in": F.lead("sweep").over(name_window),
    }
    return Store(spark, store_path).read("deliveries").withColumns(history_columns)
