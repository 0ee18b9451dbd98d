"""Bulk append with primary key enforcement: each load is accepted or rejected as a whole."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, count, count_if, expr, lit

from marketlake.operators.lookup import join_group_aggregates, skew_join
from marketlake.schemas import BY_LOAD, RUN_EVENTS, Field, Table
from marketlake.session import run_concurrently, materialize
from marketlake.sources.store import TableStore, get_load_range

LOAD_KEY = ("feed", "load_date")

# One start event per run.
RUN_STARTS = replace(RUN_EVENTS, name="run_starts", key=("run_id",))

REFUSED_KEYS = Table(
    "rejected",
    "refused_keys",
    (
        Field("target", "string", required=True),
        Field("feed", "string"),
        Field("load_date", "date"),
        Field("key", "string", required=True),
        Field("existing", "boolean", required=True),
        Field("repeated", "boolean", required=True),
    ),
    key=("target", *LOAD_KEY, "key"),
    partition=Field("target", "string", required=True),
)


def _find_conflicting_keys(
    target: DataFrame, incoming: DataFrame, key: list[str]
) -> DataFrame:
    incoming_keys = incoming.groupBy(*key).agg((count("*") > 1).alias("repeated"))
    existing_keys = target.select(*key).distinct().withColumn("existing", lit(True))
    flagged = skew_join(incoming_keys, existing_keys, key, "left").fillna(
        {"existing": False}
    )
    return flagged.filter("existing OR repeated")


def append_loads(store: TableStore, table: Table, incoming: DataFrame) -> DataFrame:
    """Append the ``incoming`` loads and return one summary row per ``feed`` and ``load_date``.

    A load is rejected if any of its keys already exists or is duplicated within or across loads,
    so load order does not matter. This call's conflicting keys are written to ``refused_keys``.
    """
    key = list(table.key)
    incoming = materialize(incoming)
    keys = incoming.select(*LOAD_KEY, *key)
    flagged = join_group_aggregates(
        keys, _find_conflicting_keys(store.read(table), keys, key), key, "left"
    )
    counts = {f"{flag}_rows": count_if(flag) for flag in ("existing", "repeated")}
    loads = materialize(
        flagged.groupBy(*LOAD_KEY)
        .agg(
            count("*").alias("offered_rows"),
            *[n.alias(name) for name, n in counts.items()],
        )
        .withColumn("accepted", expr("existing_rows + repeated_rows = 0"))
    )
    accepted = join_group_aggregates(
        incoming, loads.filter("accepted"), LOAD_KEY, "left_semi"
    )
    conflicts = flagged.filter("existing OR repeated").distinct()
    labels = {"target": lit(table.name), "key": concat_ws(", ", *key)}

    def append_accepted() -> None:
        if table.partition != BY_LOAD:
            store.append(table, accepted)
        elif load := get_load_range(accepted):
            store.append(table, accepted, load)

    run_concurrently(
        store.spark,
        append_accepted,
        lambda: store.replace(
            REFUSED_KEYS, conflicts.withColumns(labels), emptying=[table.name]
        ),
    )
    written_keys = skew_join(
        accepted.select(keys.columns), store.read(table), key, "left_semi"
    )
    written_counts = written_keys.groupBy(*LOAD_KEY).agg(
        count("*").alias("written_rows")
    )
    return skew_join(loads, written_counts, LOAD_KEY, "left").fillna(
        {"written_rows": 0}
    )
