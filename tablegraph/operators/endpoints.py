"""Match edge endpoints against node IDs.

ID tables have a single column and may contain duplicates. IDs of different types are compared as
strings, as in a bulk loader: ``'17'`` matches 17, but ``'017'`` does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, LongType, StringType

from tablegraph.functions.columns import any_null, column
from tablegraph.functions.keys import pack_keys, unpack_keys
from tablegraph.operators.frames import union_all
from tablegraph.operators.joins import lookup_join
from tablegraph.operators.skew import fits_broadcast, is_small
from tablegraph.scratch import materialize
from tablegraph.session import run_concurrently


def find_unknown_ids(
    edges: DataFrame, endpoint_cols: list[str], node_ids: DataFrame
) -> DataFrame:
    """Return each distinct ``id`` referenced in ``endpoint_cols`` but missing from ``node_ids``.

    Uses a single aggregation over just the IDs, so a hub node shuffles one row per input partition.
    """
    key_type = _common_type(edges, endpoint_cols, node_ids)
    endpoint_id = F.explode(
        F.array(*(column(name).cast(key_type) for name in endpoint_cols))
    )
    node_id = column(node_ids.columns[0]).cast(key_type)
    all_ids = edges.select(endpoint_id.alias("id"), F.lit(False).alias("known"))
    all_ids = all_ids.union(node_ids.select(node_id, F.lit(True)))
    unknown_ids = (
        pack_keys(all_ids, ["id"])
        .groupBy("id")
        .agg(F.bool_or("known").alias("known"))
        .filter("id IS NOT NULL AND NOT known")
        .select("id")
    )
    return unpack_keys(unknown_ids, ["id"], all_ids)


def flag_missing_endpoints(
    edges: DataFrame,
    start_col: str,
    start_ids: DataFrame,
    end_col: str,
    end_ids: DataFrame,
) -> DataFrame:
    """Add ``start_missing`` and ``end_missing`` to every edge; a null endpoint counts as missing.

    When both the edges and the nodes are large, the edges are joined to the unknown IDs instead of
    the nodes. The unknown IDs are usually few enough to broadcast, avoiding a shuffle of the edges.
    """
    share_lookup = (
        start_ids is end_ids
        and edges.schema[start_col].dataType == edges.schema[end_col].dataType
    )
    checks = (
        [([start_col, end_col], start_ids)]
        if share_lookup
        else [([start_col], start_ids), ([end_col], end_ids)]
    )

    def build_lookup(check: tuple[list[str], DataFrame]) -> tuple[DataFrame, bool]:
        """Return distinct IDs and a flag: True if they are the missing IDs, False if the known."""
        endpoint_cols, node_ids = check
        if is_small(edges) or fits_broadcast(node_ids):
            node_id = column(node_ids.columns[0]).cast(
                _common_type(edges, endpoint_cols, node_ids)
            )
            return node_ids.select(node_id).distinct(), False
        return materialize(find_unknown_ids(edges, endpoint_cols, node_ids)), True

    lookups = run_concurrently(edges.sparkSession, build_lookup, checks)
    flagged_df = edges
    for flag_col, endpoint_col, (lookup_ids, ids_are_missing) in (
        ("start_missing", start_col, lookups[0]),
        ("end_missing", end_col, lookups[-1]),
    ):
        join_key = column(endpoint_col).cast(lookup_ids.schema[0].dataType).alias("_id")
        lookup_df = lookup_ids.toDF("_id").withColumn(flag_col, F.lit(ids_are_missing))
        default_flag = column(endpoint_col).isNull() if ids_are_missing else F.lit(True)
        flagged_df = (
            lookup_join(
                flagged_df.select("*", join_key),
                lookup_df,
                "_id",
                "left",
                like=edges.select(join_key),
            )
            .withColumn(flag_col, F.coalesce(flag_col, default_flag))
            .drop("_id")
        )
    return flagged_df


def has_missing_endpoint() -> Column:
    """Return a predicate for dangling edges in the output of :func:`flag_missing_endpoints`."""
    return F.col("start_missing") | F.col("end_missing")


def resolved_edges(
    edges: DataFrame,
    start_col: str,
    start_ids: DataFrame,
    end_col: str,
    end_ids: DataFrame,
) -> DataFrame:
    """Return the edges whose endpoints both exist, preserving duplicates."""
    flagged_df = flag_missing_endpoints(edges, start_col, start_ids, end_col, end_ids)
    return flagged_df.filter(~has_missing_endpoint()).drop(
        "start_missing", "end_missing"
    )


def dangling_edges(
    edges: DataFrame,
    start_col: str,
    start_ids: DataFrame,
    end_col: str,
    end_ids: DataFrame,
) -> DataFrame:
    """The edges that name two ends of which at least one does not exist, with both flags."""
    non_null_edges = edges.filter(~any_null([start_col, end_col]))
    return flag_missing_endpoints(
        non_null_edges, start_col, start_ids, end_col, end_ids
    ).filter(has_missing_endpoint())


def count_dangling_edges(
    edges: DataFrame,
    start_col: str,
    start_ids: DataFrame,
    end_col: str,
    end_ids: DataFrame,
) -> int:
    """Count the :func:`dangling_edges`, skipping the join when there are no unknown IDs."""
    unknown_id_dfs = (
        find_unknown_ids(edges, [start_col], start_ids),
        find_unknown_ids(edges, [end_col], end_ids),
    )
    if not union_all(df.select() for df in unknown_id_dfs).count():
        return 0
    return dangling_edges(edges, start_col, start_ids, end_col, end_ids).count()


def _common_type(
    edges: DataFrame, endpoint_cols: list[str], node_ids: DataFrame
) -> DataType:
    types = {
        node_ids.schema[0].dataType,
        *(edges.schema[name].dataType for name in endpoint_cols),
    }
    if len(types) == 1:
        return types.pop()
    return (
        LongType()
        if all(isinstance(dtype, IntegralType) for dtype in types)
        else StringType()
    )
