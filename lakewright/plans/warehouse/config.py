"""Warehouse configuration: storage paths, and table definitions in load order with their key constraints."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import CharType, StructType

from lakewright import schemas
from lakewright.functions.conversion import get_storage_type
from lakewright.operators.columns import require_columns
from lakewright.schemas import DATE, STRING, schema_of, with_columns
from lakewright.sources.strict_csv import PLAIN, QUOTED, FileLayout


@dataclass(frozen=True, eq=False)
class TableSpec(FileLayout):
    """A table's file layout, primary ``key`` and foreign keys (``references`` maps a column to its parent table)."""

    key: tuple[str, ...]
    references: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        super().__post_init__()
        if not self.key:
            raise ValueError(f"table {self.name} needs a key")
        require_columns(self.columns.names, [*self.key, *self.references])

    @property
    def stored_schema(self) -> StructType:
        """The storage schema: key columns first, then the remaining columns and the source file name."""
        types = {
            column.name: get_storage_type(column.dataType) for column in self.columns
        }
        return schema_of(
            **{name: types[name] for name in self.key} | types, source_file=STRING
        )


_CODE = CharType(3)
_SALES_FILE_COLUMNS = with_columns(
    schema_of(orderdate=DATE, stockdate=DATE),
    **{column.name: column.dataType for column in schemas.SHOP_SALES},
)

TERRITORIES = TableSpec(
    "territories", schemas.SHOP_TERRITORIES, PLAIN, key=("salesterritorykey",)
)
SUBCATEGORIES = TableSpec(
    "product_subcategories",
    schemas.SHOP_SUBCATEGORIES,
    PLAIN,
    key=("productsubcategorykey",),
)
CUSTOMERS = TableSpec(
    "customers",
    with_columns(
        schemas.SHOP_CUSTOMERS, maritalstatus=_CODE, gender=_CODE, homeowner=_CODE
    ),
    QUOTED,
    key=("customerkey",),
)
PRODUCTS = TableSpec(
    "products",
    schemas.SHOP_PRODUCTS,
    QUOTED,
    key=("productkey",),
    references={"productsubcategorykey": SUBCATEGORIES.name},
)
SALES = TableSpec(
    "sales",
    _SALES_FILE_COLUMNS,
    QUOTED,
    key=("ordernumber",),
    references={
        "productkey": PRODUCTS.name,
        "customerkey": CUSTOMERS.name,
        "territorykey": TERRITORIES.name,
    },
)
SHOP_TABLES = (TERRITORIES, SUBCATEGORIES, CUSTOMERS, PRODUCTS, SALES)


@dataclass(frozen=True)
class WarehouseConfig:
    """Files arrive in ``inbox``; tables are stored under ``root`` and registered in the catalog ``database``."""

    inbox: str
    root: str
    database: str
    tables: tuple[TableSpec, ...] = SHOP_TABLES

    def __post_init__(self) -> None:
        seen_tables: dict[str, TableSpec] = {}
        for table in self.tables:
            for column, parent in table.references.items():
                if parent not in seen_tables or len(seen_tables[parent].key) != 1:
                    raise ValueError(
                        f"{table.name}.{column} must refer to an earlier table with a one-column key"
                    )
            seen_tables[table.name] = table

    @classmethod
    def from_json(cls, text: str) -> "WarehouseConfig":
        """Parse a JSON configuration as shown in the README. Requires an active SparkSession to parse the column DDL."""
        settings = json.loads(text)
        tables = tuple(
            TableSpec(
                name=table["name"],
                columns=StructType.fromDDL(table["columns"]),
                file_format=table["format"],
                key=tuple(table["key"]),
                references=table.get("references", {}),
            )
            for table in settings.get("tables", ())
        )
        return cls(
            settings["inbox"],
            settings["root"],
            settings["database"],
            tables or SHOP_TABLES,
        )
