"""The data model: source fields and warehouse table definitions.

A customs declaration has items and an item has sub-items. The source has one line per
sub-item and repeats the item's amounts on each of them, so every total counts an item once, using
its *first line*: the lowest sub-item number (nulls last), then the lowest line id.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

DEFAULT_YEAR = 2025
IMPORT = "IMPORTACION"
EXPORT = "EXPORTACION"

MONEY_TYPE = "decimal(18,2)"
UNIT_PRICE_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(38,2)"

# The normalised names of the 47 fields in a monthly file, in source order.
SOURCE_FIELDS = tuple("""
    despacho_cifrado operacion destinacion regimen oficializacion cancelacion anio mes aduana
    cotizacion medio_transporte canal item pais_origen pais_procedenciadestino uso
    unidad_medida_estadistica cantidad_estadistica kilo_neto kilo_bruto fob_dolar flete_dolar
    seguro_dolar imponible_dolar imponible_gs ajuste_a_incluir ajuste_a_deducir posicion rubro
    desc_capitulo desc_partida desc_posicion mercaderia marca_item acuerdo numero_subitem
    cantidad_subitem precion_unitario_subitem sub_item_desc sub_item_marca derecho isc servicio
    renta iva otros total
    """.split())

# Source fields that are not plain text, grouped by type.
AMOUNT_FIELDS = tuple("""
    cotizacion cantidad_estadistica kilo_neto kilo_bruto fob_dolar flete_dolar seguro_dolar
    imponible_dolar imponible_gs ajuste_a_incluir ajuste_a_deducir cantidad_subitem
    precion_unitario_subitem derecho isc servicio renta iva total
    """.split())
DATE_FIELDS = ("oficializacion", "cancelacion")
NUMBER_FIELDS = ("item", "numero_subitem")
COUNTRY_FIELDS = ("pais_origen", "pais_procedenciadestino")

ITEM_KEY = ("despacho_cifrado", "item")
SUBITEM_KEY = (*ITEM_KEY, "numero_subitem")
PRODUCT_ATTRIBUTES = (
    "rubro",
    "desc_capitulo",
    "desc_partida",
    "desc_posicion",
    "mercaderia",
)

# The staging and fact tables are partitioned by source file, the unit of loading and deletion. The
# partition value is a hash of `archivo`, since not every file name is a valid directory name.
FILE_PARTITION = "file_hash"
PART = "part"

# Placeholder file names for fact rows that did not come from a monthly file.
AMENDMENT_FILE = "(enmiendas)"
ARCHIVE_FILE = "(carga anterior)"


def amount_type(field: str) -> str:
    """Return the decimal type of an amount field: scale 4 for the unit price, otherwise scale 2."""
    return UNIT_PRICE_TYPE if field == "precion_unitario_subitem" else MONEY_TYPE


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. `columns` maps each column name to its Spark SQL type, in schema order.

    A table may be partitioned by one of its columns, or by `FILE_PARTITION`. The `part_rule` expression
    computes the `PART` subpartition; a row stays in the subpartition it was first assigned to.
    """

    name: str
    columns: Mapping[str, str]
    primary_key: str | None = None
    partition: str | None = None
    part_rule: str | None = None

    @property
    def partition_columns(self) -> list[str]:
        return (
            [self.partition, PART]
            if self.part_rule
            else [self.partition] if self.partition else []
        )

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


@dataclass(frozen=True, eq=False, kw_only=True)
class Dimension(Table):
    """A dimension table whose members are the distinct values of the source `fields`."""

    natural_key: str
    fact_key: str
    fields: tuple[str, ...]

    @property
    def field(self) -> str:
        """The source field that the fact table's foreign key represents."""
        return self.fields[0]


def _make_dimension(
    entity: str, natural_key: str, *fields: str, **attributes: str
) -> Dimension:
    return Dimension(
        name=f"dim_{entity}",
        columns={f"id_{entity}": "int", natural_key: "string", **attributes},
        primary_key=f"id_{entity}",
        natural_key=natural_key,
        fact_key=f"{entity}_key",
        fields=fields,
    )


DATE = _make_dimension(
    "fecha",
    "fecha",
    *DATE_FIELDS,
    fecha="date",
    anio="int",
    mes_numero="int",
    mes_nombre="string",
    trimestre="int",
    anio_mes="string",
)
PRODUCT = _make_dimension(
    "producto",
    "posicion_ncm",
    "posicion",
    **dict.fromkeys(PRODUCT_ATTRIBUTES, "string"),
)
BRAND = _make_dimension("marca", "marca", "marca_item")
USE = _make_dimension("destino", "uso_estado", "uso")
OFFICE = _make_dimension("aduana", "aduana_nombre", "aduana")
COUNTRY = _make_dimension("pais", "pais_nombre", *COUNTRY_FIELDS)
CHANNEL = _make_dimension("canal", "canal_cod", "canal")
OPERATION = _make_dimension(
    "operacion",
    "operacion_desc",
    "operacion",
    es_importacion="boolean",
    es_exportacion="boolean",
)
REGIME = _make_dimension("regimen", "regimen_cod", "regimen")
TRANSPORT = _make_dimension("transporte", "medio_transporte_desc", "medio_transporte")
AGREEMENT = _make_dimension("acuerdo", "acuerdo_desc", "acuerdo")
UNIT = _make_dimension("umedida", "unidad_medida_desc", "unidad_medida_estadistica")

# The date dimension derives its ids from the date; all other dimensions use generated surrogate keys.
SURROGATE_KEY_DIMENSIONS = (
    PRODUCT,
    BRAND,
    USE,
    OFFICE,
    COUNTRY,
    CHANNEL,
    OPERATION,
    REGIME,
    TRANSPORT,
    AGREEMENT,
    UNIT,
)
DIMENSIONS = (DATE, *SURROGATE_KEY_DIMENSIONS)
SINGLE_COLUMN_DIMENSIONS = (OFFICE, CHANNEL, REGIME, TRANSPORT, UNIT, BRAND, USE)

# Maps each fact measure to its source field.
FACT_MEASURES = {
    "fob_usd": "fob_dolar",
    "flete_usd": "flete_dolar",
    "seguro_usd": "seguro_dolar",
    "kilo_neto": "kilo_neto",
    "kilo_bruto": "kilo_bruto",
    "sub_item_cantidad": "cantidad_subitem",
    "sub_item_precio_un": "precion_unitario_subitem",
    "ajuste_incluir": "ajuste_a_incluir",
    "ajuste_deducir": "ajuste_a_deducir",
    "impuesto_iva": "iva",
    "impuesto_derecho": "derecho",
    "impuesto_isc": "isc",
    "anticipo_renta": "renta",
    "tasa_valoracion": "cotizacion",
    "impuesto_iva_real_usd": "iva_usd",
}

# All fact columns mapped from a source field. The line id serves as the primary key: it is
# unique, stable across task retries and reloads, and traceable to the source line.
FACT_FIELDS = {
    "id_fact": "line_id",
    "archivo": "archivo",
    "despacho_id": "despacho_cifrado",
    "item_nro": "item",
    "sub_item_nro": "numero_subitem",
    "oficializacion": "oficializacion",
    "cancelacion": "cancelacion",
    **FACT_MEASURES,
}

# Updating a row rewrites only its subpartition (one task's output). First lines other than sub-item 1
# can be superseded by late-arriving lines, so they are isolated in their own small subpartitions.
FACT = Table(
    "fact_aduana",
    {
        "id_fact": "bigint",
        **{dimension.fact_key: "int" for dimension in DIMENSIONS},
        "despacho_id": "string",
        "item_nro": "int",
        "sub_item_nro": "int",
        "es_primer_subitem": "boolean",
        "oficializacion": "date",
        "cancelacion": "date",
        "dias_despacho": "int",
        **{column: amount_type(field) for column, field in FACT_MEASURES.items()},
        "batch_id": "string",
        "fecha_carga": "timestamp",
        "archivo": "string",
        # The original id of an `AMENDMENT_FILE` or `ARCHIVE_FILE` row; null for rows from monthly files.
        "source_id": "bigint",
    },
    primary_key="id_fact",
    partition=FILE_PARTITION,
    part_rule="2 * spark_partition_id() + if(es_primer_subitem AND coalesce(sub_item_nro, 2) > 1, 1, 0)",
)

# The exported fact table is partitioned by official year instead, since reports filter on it.
PUBLISHED_FACT = Table(
    FACT.name, {**FACT.columns, "anio": "int"}, FACT.primary_key, partition="anio"
)

# Staging stores amounts as unrounded doubles. In the rare case that an amount exceeds double precision,
# the line's raw amount strings are also stored in `long_amounts`, so the fact table is accurate to the cent.
STAGING = Table(
    "stg_aduana",
    {
        "line_id": "bigint",
        "archivo": "string",
        **dict.fromkeys(SOURCE_FIELDS, "string"),
        **dict.fromkeys(AMOUNT_FIELDS, "double"),
        **dict.fromkeys(DATE_FIELDS, "date"),
        **dict.fromkeys(NUMBER_FIELDS, "int"),
        "long_amounts": "array<string>",
    },
    primary_key="line_id",
    partition=FILE_PARTITION,
)

# The destination code lookup table: maps model column names to the workbook's normalised headers.
DICTIONARY_FIELDS = {
    "cod_destinacion": "cd",
    "descripcion_dest": "descripcin",
    "tipo_regimen_base": "suspensivo__definitivo__temporal",
    "tipo_operacion_base": "import__export",
    "observacion": "observacion",
}
DICTIONARY = Table("stg_destinaciones", dict.fromkeys(DICTIONARY_FIELDS, "string"))

ITEM_VIEW = "v_analisis_importaciones"
MONTHLY_REVENUE = Table(
    "agg_recaudacion_por_mes",
    {
        "anio": "int",
        "mes_nombre": "string",
        "total_fob": TOTAL_TYPE,
        "total_iva": TOTAL_TYPE,
        "cantidad_despachos": "bigint",
    },
)

BASE_TABLES = (STAGING, DICTIONARY, *DIMENSIONS, FACT)
