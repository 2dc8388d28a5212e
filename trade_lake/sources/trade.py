"""Typed trade data at the grain a job needs: lines, sub-items, items, declarations or products.

Jobs request fields by name, so only those are read, parsed and shuffled. They are written against
the `Trade` interface and run unchanged on raw lines (`Lines`) or on a stored star schema (`Star`).
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    named_struct,
    negative,
    struct,
)

from trade_lake import model
from trade_lake.functions.dates import is_official_date_in
from trade_lake.functions.labels import canonical_agreement
from trade_lake.functions.measures import vat_to_usd
from trade_lake.functions.parsing import amount, typed_field
from trade_lake.operators.picking import first_per_key, deduplicate_names

_NULL_SUBITEM_SORT_KEY = 1_000_000_000


def line_order(
    subitem_col: str = "numero_subitem", line_id_col: str = "line_id"
) -> Column:
    """Return the sort key for an item's lines. The line that sorts first represents the item."""
    subitem_number = coalesce(subitem_col, lit(_NULL_SUBITEM_SORT_KEY))
    return named_struct(lit("subitem"), subitem_number, lit("line_id"), line_id_col)


class Trade(ABC):
    """Interface to trade data: the source fields plus `line_id`, `archivo` and `iva_usd` (VAT in USD)."""

    @abstractmethod
    def lines(self, *fields: str) -> DataFrame:
        """Return one row per line."""

    def subitems(self, *fields: str) -> DataFrame:
        """Return one row per sub-item, with its key and the values of its earliest line by `line_id`."""
        lines = self.lines(*deduplicate_names(*model.SUBITEM_KEY, "line_id", *fields))
        return first_per_key(lines, model.SUBITEM_KEY, col("line_id"), fields)

    def items(self, *fields: str, year: int | None = None) -> DataFrame:
        """Return the first line of each item, optionally filtered to official dates in `year`.

        Deduplication runs before the year filter, since an item's lines may have different dates.
        """
        required_fields = (
            deduplicate_names(*fields, "oficializacion") if year else fields
        )
        lines = self.lines(
            *deduplicate_names(*model.SUBITEM_KEY, "line_id", *required_fields)
        )
        items = first_per_key(lines, model.ITEM_KEY, line_order(), required_fields)
        return (items.where(is_official_date_in(year)) if year else items).select(
            *fields
        )

    def imports(self, *fields: str, year: int) -> DataFrame:
        """Return the import items for `year`."""
        items = self.items("operacion", *fields, year=year)
        return items.where(col("operacion") == model.IMPORT).drop("operacion")

    def declarations(self, *fields: str, **aggregates: Column) -> DataFrame:
        """Return one row per declaration number, with the values of its earliest line by `line_id`.

        `aggregates` are computed over all lines of the declaration and may reference any of `fields`.
        """
        lines = self.lines(*deduplicate_names("despacho_cifrado", "line_id", *fields))
        keyed_lines = lines.where("despacho_cifrado IS NOT NULL")
        return first_per_key(
            keyed_lines, ["despacho_cifrado"], col("line_id"), fields, **aggregates
        )

    def products(self, *attributes: str) -> DataFrame:
        """Return one row per tariff code (`posicion`), taken from the line with the longest goods description."""
        lines = self.lines(
            *deduplicate_names("posicion", "line_id", "mercaderia", *attributes)
        )
        return select_longest_description(
            lines.where("posicion IS NOT NULL"), "posicion", "line_id", attributes
        )

    def per_product(
        self, items: DataFrame, amount_cols: Sequence[str], *attributes: str
    ) -> DataFrame:
        """Count `items` and sum `amount_cols`, grouped by all other columns, then join product `attributes`.

        Pre-aggregating reduces the join input to a few rows per tariff code, however many items the code has.
        """
        group_cols = [name for name in items.columns if name not in amount_cols]
        totals = items.groupBy(*group_cols).agg(
            count("*").alias("items"),
            *[F.sum(name).alias(name) for name in amount_cols],
        )
        return totals.join(self.products(*attributes), "posicion")


def select_longest_description(
    rows: DataFrame, code_col: str, order_col: str, columns: tuple[str, ...]
) -> DataFrame:
    """Return the row with the longest `mercaderia` per tariff code, breaking ties by the lowest `order_col`."""
    length = coalesce(F.length("mercaderia"), lit(-1))
    return first_per_key(rows, [code_col], struct(negative(length), order_col), columns)


class Lines(Trade):
    """Trade data backed by one wide table, batch or streaming; `read_field` parses a column to its type.

    Exposes two additional fields: `otros_amount`, the other charges parsed as an amount, and
    `full_description`, the untruncated goods description.
    """

    def __init__(
        self, table: DataFrame, read_field: Callable[[str], Column] = typed_field
    ) -> None:
        self.table = table
        self._read_field = read_field

    def lines(self, *fields: str) -> DataFrame:
        return self.table.withColumns(
            {field: self.field(field) for field in fields}
        ).selectExpr(*fields)

    def field(self, name: str) -> Column:
        """Return the typed value of a field as a column expression over `table`."""
        if name == "acuerdo":
            return canonical_agreement(col(name))
        if name == "iva_usd":
            return vat_to_usd(self._read_field("iva"), self._read_field("cotizacion"))
        if name == "otros_amount":
            return amount(col("otros"))
        if name == "full_description":
            return col("mercaderia")
        return self._read_field(name)

    def over(self, table: DataFrame) -> Lines:
        """Wrap another table, such as a subset of this one, using the same field parser."""
        return Lines(table, self._read_field)


class TypedLines(Trade):
    """Trade data backed by a table whose fields are already typed, cleaned and derived."""

    def __init__(self, table: DataFrame) -> None:
        self.table = table

    def lines(self, *fields: str) -> DataFrame:
        return self.table.select(*fields)
