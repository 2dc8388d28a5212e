"""Test data builders. All declarations, names and corrupted values are synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from trade_lake import model
from trade_lake.model import Table
from trade_lake.sources import tables

JANUARY = "2025_ENERO.csv"
FEBRUARY = "2025_FEBRERO.csv"
MARCH = "2025_MARZO.csv"
EDGE_CASE_FILE_NAME = "2025_AÑO=50%/'" + "x" * 300 + ".csv"

_INPUT_TABLES = {
    "lines": tables.RAW_LINES,
    "records": tables.RAW_RECORDS,
    "amendments": tables.AMENDMENTS,
    "destinations": tables.DESTINATIONS,
    "old_facts": tables.ARCHIVE_FACTS,
    "old_members": tables.ARCHIVE_MEMBERS,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    model.MONEY_TYPE: pa.decimal128(18, 2),
}
_DEFAULT_LINE = {
    "archivo": JANUARY,
    "operacion": model.IMPORT,
    "oficializacion": "15/01/2025",
    "aduana": "PUERTO",
    "canal": "V",
    "cotizacion": "7000",
    "pais_origen": "AA - ALFA",
    "posicion": "0101",
}


def make_line(
    line_id: int,
    declaration: str | None = "D1",
    item: object = 1,
    subitem: object = 1,
    **fields: object,
) -> dict:
    """Build a raw import line from default values and the given field overrides."""
    values = {
        **_DEFAULT_LINE,
        "despacho_cifrado": declaration,
        "item": item,
        "numero_subitem": subitem,
        **fields,
    }
    return {
        "line_id": line_id,
        **{
            name: None if value is None else str(value)
            for name, value in values.items()
        },
    }


def items(fields: str, *values: tuple, **common_fields: object) -> list[dict]:
    """Build one line per tuple in `values`, mapped to the space-separated `fields`, each with a unique item number."""
    return [
        make_line(n, item=n, **common_fields, **dict(zip(fields.split(), row_values)))
        for n, row_values in enumerate(values)
    ]


def make_amendment(
    amendment_id: int, issued_at: str, *key: object, **fields: object
) -> dict:
    """Build an amendment row. `issued_at` is an ISO timestamp interpreted as UTC."""
    return {
        **make_line(0, *key, **fields),
        "amendment_id": amendment_id,
        "emitido": datetime.fromisoformat(f"{issued_at}Z"),
    }


def make_arrow_table(rows: Iterable[dict], table: Table) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict], table: Table = tables.RAW_LINES
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, table))


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first."""
    rows = (result.select(*columns) if columns else result).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def write_input_tables(data_dir: Path, **rows: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, table in _INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), table),
            tables.input_path(str(data_dir), table),
        )
    return str(data_dir)


def make_csv_bytes(
    lines: Iterable[dict], fields: Sequence[str] = model.SOURCE_FIELDS
) -> bytes:
    """Serialise raw lines in the monthly CSV format, encoded as cp1252."""
    buffer = io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow(field.upper().replace("_", " ") for field in fields)
    writer.writerows([row.get(field) for field in fields] for row in lines)
    return buffer.getvalue().encode("cp1252")


_AMOUNTS = (
    *[
        "100",
        "100",
        "250,5",
        "250.50",
        "7000",
        "1,005",
        "12",
        "999,95",
        "1250000",
        "3",
        "40",
    ]
    * 3,
    *[
        None,
        "",
        "0",
        "-0,00",
        "-100",
        " 7,5 ",
        ",5",
        "12,",
        "+3",
        "-2,675",
        "0,004",
        "1.234,56",
        "1e3",
        "1.0d",
        "S/D",
    ],
    *["0,00499999999999999999", "12345678901234", "١٢", "5\n", "5\xa0", "-", ","],
)
_DATES = (
    *[
        "15/01/2025",
        "1/1/2025",
        "31/01/2025",
        "2/02/2025",
        "30/09/2025",
        "1/10/2025",
        "5/12/2025",
        "31/12/2025",
    ]
    * 3,
    *[
        None,
        "31/12/2024",
        "1/1/2026",
        "31/02/2025",
        "2025-03-04",
        "1/1/0001",
        "10/10/1582",
        "1/1/0000",
        " 1/1/2025",
    ],
)
_COUNTRIES = (
    *[f"X{number} - PAIS {number}" for number in range(12)],
    *[
        None,
        "",
        "AA - ",
        "ES - ESPA\\A",
        "ESPAÑA",
        "A - B - PAIS 1\xa0",
        "pais 1",
        "ZZ - \U0001d400",
        "ZZ - Ａ",
    ],
)
_VALUE_POOLS = {
    **dict.fromkeys(
        model.SOURCE_FIELDS, ("UNO", "UNO", "uno", "UNO ", "DOS", "TRES", "Ñ", "", None)
    ),
    **dict.fromkeys((*model.AMOUNT_FIELDS, "otros"), _AMOUNTS),
    **dict.fromkeys(model.DATE_FIELDS, _DATES),
    **dict.fromkeys(model.COUNTRY_FIELDS, _COUNTRIES),
    "iva": (*_AMOUNTS, "9999999999999,995", "1234567890123,455"),
    "despacho_cifrado": (
        None,
        "",
        *["WIDE"] * 40,
        *[f"D{number}" for number in range(150)],
    ),
    "item": (
        None,
        "x",
        "01",
        "1234567890",
        *["1", "2", "3"] * 20,
        *map(str, range(100)),
    ),
    "numero_subitem": (None, "A", "0", "1", "1", "1", "2", "2", "10", "999999999"),
    "operacion": (
        *[model.IMPORT] * 12,
        *[model.EXPORT] * 3,
        "importacion",
        "IMPORTACION MENOR",
        "ALL",
        None,
    ),
    "canal": ("V", "V", "N", "R", "r", "A", None),
    "acuerdo": (
        "SIN ACUERDO",
        "sin acuerdo",
        "SIN ACUERDO ",
        "Otros acuerdos",
        "ACE 18",
        "ACE 35",
        None,
    ),
    "posicion": (
        None,
        "",
        *["0101"] * 80,
        *["0202", "0303"] * 20,
        *[f"9{number}" for number in range(120)],
    ),
    "rubro": (
        None,
        "",
        "R" * 38,
        "R" * 39,
        "R" * 46,
        *[f"RUBRO {number}" for number in range(12)],
    ),
    "mercaderia": (
        None,
        "",
        'TUBO 3/4"',
        "M" * 45,
        "M" * 50 + "A",
        "M" * 50 + "B",
        "\U0001f4e6" * 51,
        "DOS\nLINEAS",
    ),
    "marca_item": (
        None,
        "",
        "***",
        "ACME",
        "acme.",
        "ACNE",
        "MARCALARGA",
        "MARCA-LARGO",
        "MARCALARG",
    ),
}


def generate_edge_case_tables(
    num_lines: int = 1800, seed: int = 7
) -> dict[str, list[dict]]:
    """Generate tables with nulls, ties, duplicates, boundary values and skew (a third of the rows share one sub-item)."""
    choice = Random(seed).choice

    def generate_fields(index: int) -> dict:
        values = {field: choice(pool) for field, pool in _VALUE_POOLS.items()}
        return (
            values
            if index % 3
            else values
            | {"despacho_cifrado": "HOT", "item": "1", "numero_subitem": "2"}
        )

    files = (
        JANUARY,
        FEBRUARY,
        MARCH,
        MARCH,
        EDGE_CASE_FILE_NAME,
        "2024_DICIEMBRE.csv",
        "",
    )
    lines = [
        {
            "line_id": index * 37 - 500,
            "archivo": choice(files),
            **generate_fields(index),
        }
        for index in range(num_lines)
    ]
    lines += [
        row | {"line_id": 2**40 + index, "archivo": choice(files)}
        for index, row in enumerate(lines[:60])
    ]

    midnight = datetime(2025, 3, 1, tzinfo=UTC)
    timestamps = [
        midnight + timedelta(days=days, microseconds=offset)
        for days in (0, 1, 40, 320)
        for offset in (-1, 0)
    ]
    amendments = [
        {"amendment_id": index, "emitido": choice(timestamps), **generate_fields(index)}
        for index in range(num_lines // 4)
    ]

    member_ids = (None, -1, *range(1, 8))
    archive_facts = [
        {
            "id_fact": choice((None, index, index, 5)),
            **{
                dimension.fact_key: choice(member_ids) for dimension in model.DIMENSIONS
            },
            "despacho_id": choice(_VALUE_POOLS["despacho_cifrado"]),
            "item_nro": choice((None, 1, 2)),
            "es_primer_subitem": choice((None, False, True, True)),
            "oficializacion": choice(
                (None, date(2024, 9, 30), date(2024, 10, 1), date(2024, 12, 31))
            ),
            "fob_usd": choice((None, Decimal("-5.00"), Decimal("10.25"))),
        }
        for index in range(num_lines // 4)
    ]
    natural_keys = (
        None,
        "",
        "PAIS 1",
        "PAIS 2",
        "ESPAÑA",
        "UNO",
        "ACME",
        "0101",
        "RETIRADO",
    )
    dimensions = [
        dimension.name
        for dimension in model.DIMENSIONS
        if dimension is not model.OFFICE
    ]
    archive_members = [
        {
            "member_id": choice(member_ids),
            "dim_name": choice(dimensions),
            "clave": choice(natural_keys),
        }
        for _ in range(90)
    ]
    destinations = [
        ("UNO", "a"),
        ("UNO", "a"),
        ("DOS", "b"),
        ("DOS", "c"),
        ("", None),
        (None, "d"),
    ]
    return {
        "lines": lines,
        "amendments": amendments + amendments[::5],
        "destinations": [
            {"cd": code, "descripcin": "TEXTO", "observacion": note}
            for code, note in destinations
        ],
        "old_facts": archive_facts + archive_facts[::7],
        "old_members": archive_members,
    }
