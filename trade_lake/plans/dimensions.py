"""Full and incremental loads of the twelve dimensions. Incremental loads preserve surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    month,
    quarter,
    when,
    year,
)

from trade_lake import model, storage
from trade_lake.functions.dates import date_key, month_name, year_month
from trade_lake.functions.labels import operation_flags
from trade_lake.model import Dimension, Table
from trade_lake.operators.joins import SizedFrame
from trade_lake.operators.ranking import with_window_columns
from trade_lake.operators.shaping import union_by_name
from trade_lake.sources.tables import ARCHIVE_MEMBERS
from trade_lake.sources.trade import Trade, select_longest_description
from trade_lake.sources.warehouse import Warehouse

EXTENDED_MEMBERS = Table("dim_miembros", ARCHIVE_MEMBERS.columns)


def get_distinct_members(trade: Trade, dimensions: Sequence[Dimension]) -> DataFrame:
    """Return the distinct members (dim_name, clave) of all `dimensions` in a single scan of the lines."""
    dimension_by_field = {
        field: dimension.name for dimension in dimensions for field in dimension.fields
    }
    values = trade.lines(*dimension_by_field).unpivot(
        [],
        [col(f).alias(name) for f, name in dimension_by_field.items()],
        "dim_name",
        "clave",
    )
    return values.where("clave IS NOT NULL").distinct()


def build_date_dimension(trade: Trade) -> DataFrame:
    """Build the date dimension, with one row per distinct official or clearance date."""
    dates = get_distinct_members(trade, [model.DATE]).selectExpr("clave AS fecha")
    return dates.select(
        date_key("fecha").alias("id_fecha"),
        "fecha",
        year("fecha").alias("anio"),
        month("fecha").alias("mes_numero"),
        month_name("fecha").alias("mes_nombre"),
        quarter("fecha").alias("trimestre"),
        year_month("fecha").alias("anio_mes"),
    )


def load_dimensions(
    warehouse: Warehouse,
    trade: Trade,
    dimensions: Sequence[Dimension] = model.DIMENSIONS,
) -> None:
    """Overwrite dimensions. Surrogate keys start at 1 in natural key order, so reloads are deterministic."""
    simple_dimensions = [
        dimension
        for dimension in dimensions
        if dimension not in (model.DATE, model.PRODUCT)
    ]

    def load_dates() -> None:
        warehouse.replace(model.DATE, build_date_dimension(trade))

    def load_products() -> None:
        warehouse.finish_rewrite(model.PRODUCT)
        products = with_window_columns(
            trade.products(*model.PRODUCT_ATTRIBUTES), ["posicion"]
        )
        warehouse.replace(
            model.PRODUCT,
            products.selectExpr(
                "*", "number AS id_producto", "posicion AS posicion_ncm"
            ),
        )

    def load_simple_dimensions() -> None:
        numbered = with_window_columns(
            get_distinct_members(trade, simple_dimensions), ["clave"], ["dim_name"]
        )
        members = storage.checkpointed(
            numbered.selectExpr("dim_name", "clave", "number AS member_id")
        )
        storage.run_concurrently(
            warehouse.spark,
            [
                partial(warehouse.replace, d, _select_dimension_rows(d, members))
                for d in simple_dimensions
            ],
        )

    loaders = {
        load_simple_dimensions: simple_dimensions,
        load_products: model.PRODUCT in dimensions,
        load_dates: model.DATE in dimensions,
    }
    storage.run_concurrently(
        warehouse.spark, [loader for loader, requested in loaders.items() if requested]
    )


def _select_dimension_rows(dimension: Dimension, members: DataFrame) -> DataFrame:
    """Select one dimension's rows from the long-format members table."""
    dimension_rows = members.where(col("dim_name") == dimension.name)
    if dimension is model.OPERATION:
        dimension_rows = dimension_rows.withColumns(operation_flags(col("clave")))
    return dimension_rows.withColumnsRenamed(
        {"member_id": dimension.primary_key, "clave": dimension.natural_key}
    )


def match_members(
    existing: DataFrame, trade: Trade, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Match incoming members to existing ones (dim_name, member_id, clave) and assign ids to new members.

    The status is `matched`, `retained` (existing only) or `new`. Duplicate members resolve to their lowest
    id. New ids start after the highest existing id, including invalid rows, since facts may reference them.
    """
    existing = existing.where(
        col("dim_name").isin([dimension.name for dimension in dimensions])
    )
    valid_members = existing.where("member_id IS NOT NULL AND clave IS NOT NULL")
    incoming = get_distinct_members(trade, dimensions).withColumn("incoming", lit(True))
    status = "CASE WHEN count(member_id) = 0 THEN 'new' WHEN any(incoming) THEN 'matched' ELSE 'retained' END"
    matched = (
        union_by_name([valid_members, incoming])
        .groupBy("dim_name", "clave")
        .agg(expr(status).alias("status"), F.min("member_id").alias("stored_id"))
    )
    # Safe to broadcast: one row per dimension.
    max_ids = broadcast(
        existing.groupBy("dim_name").agg(F.max("member_id").alias("highest_id"))
    )
    numbered = with_window_columns(matched, ["clave"], ["dim_name", "status"]).join(
        max_ids, "dim_name", "left"
    )
    return numbered.selectExpr(
        *matched.columns,
        "coalesce(stored_id, greatest(highest_id, 0) + number) AS member_id",
    )


def upsert_members(
    warehouse: Warehouse,
    archive: DataFrame,
    trade: Trade,
    dimensions: Sequence[Dimension],
) -> DataFrame:
    """Insert new members into an archived load's long-format members table and return the match results.

    Existing rows are unchanged. The first run starts from `archive`; later runs read the extended table.
    """
    warehouse.finish_rewrite(EXTENDED_MEMBERS)
    existing = (
        warehouse.read(EXTENDED_MEMBERS) if warehouse.has(EXTENDED_MEMBERS) else archive
    )
    matches = storage.checkpointed(match_members(existing, trade, dimensions))
    warehouse.rewrite(
        EXTENDED_MEMBERS, union_by_name([existing, matches.where("status = 'new'")])
    )
    return matches


def extend_dimensions(warehouse: Warehouse, trade: Trade) -> None:
    """Add new members from incoming lines to the existing dimensions. Idempotent."""
    warehouse.finish_rewrite(model.PRODUCT)
    if not all(warehouse.has(dimension) for dimension in model.DIMENSIONS):
        load_dimensions(warehouse, trade)
        return
    surrogate_dimensions = model.SURROGATE_KEY_DIMENSIONS
    matches = storage.checkpointed(
        match_members(
            warehouse.members(surrogate_dimensions), trade, surrogate_dimensions
        )
    )

    def extend_dimension(dimension: Dimension) -> None:
        if dimension is model.DATE:
            warehouse.append(
                dimension,
                build_date_dimension(trade).join(
                    warehouse.read(dimension), "id_fecha", "anti"
                ),
            )
        elif dimension is model.PRODUCT:
            warehouse.rewrite(dimension, _merge_products(warehouse, trade, matches))
        else:
            warehouse.append(
                dimension,
                _select_dimension_rows(dimension, matches.where("status = 'new'")),
            )

    storage.run_concurrently(
        warehouse.spark,
        [partial(extend_dimension, dimension) for dimension in model.DIMENSIONS],
    )


def _merge_products(
    warehouse: Warehouse, trade: Trade, matches: DataFrame
) -> DataFrame:
    """Merge existing and incoming products, keeping the longest description and preserving ids."""
    incoming = trade.products(*model.PRODUCT_ATTRIBUTES).withColumnRenamed(
        "posicion", "posicion_ncm"
    )
    incoming = incoming.join(
        _select_dimension_rows(model.PRODUCT, matches), "posicion_ncm"
    ).withColumn("arrival", lit(1))
    # Any incoming row takes precedence over an existing product whose attributes are all null.
    has_attributes = coalesce(*model.PRODUCT_ATTRIBUTES).isNotNull()
    existing = warehouse.read(model.PRODUCT).withColumn(
        "arrival", when(has_attributes, 0).otherwise(2)
    )
    return select_longest_description(
        union_by_name([existing, incoming]),
        "posicion_ncm",
        "arrival",
        tuple(model.PRODUCT.columns),
    )


def update_product_descriptions(
    warehouse: Warehouse, codes: SizedFrame, lines: DataFrame
) -> None:
    """Recompute descriptions for the tariff `codes` (posicion) from `lines`, breaking ties by lowest `arrival`.

    Ids are preserved. A code with no lines keeps its dimension row, with null attributes.
    """
    warehouse.finish_rewrite(model.PRODUCT)
    existing = warehouse.read(model.PRODUCT).withColumnRenamed(
        "posicion_ncm", "posicion"
    )
    descriptions = select_longest_description(
        lines, "posicion", "arrival", model.PRODUCT_ATTRIBUTES
    )
    affected = existing.join(codes.rows, "posicion", "semi").drop(
        *model.PRODUCT_ATTRIBUTES
    )
    products = existing.join(codes.rows, "posicion", "anti").unionByName(
        affected.join(descriptions, "posicion", "left")
    )
    warehouse.rewrite(
        model.PRODUCT, products.withColumnRenamed("posicion", "posicion_ncm")
    )
