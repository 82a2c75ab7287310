"""Business table definitions: raw string columns, clean schemas and foreign keys."""

from __future__ import annotations

from dataclasses import dataclass

from scrubline.functions.dates import DateFormats

# Unique source row number. Defines the ordering wherever the "first" or "last" row is selected.
ROW_NUMBER_COL = "row_original"


@dataclass(frozen=True)
class Table:
    """A manually entered table. Raw columns are strings, as type inference would strip phone numbers' leading zeros.

    Attributes:
        name: the name of the raw table.
        fields: the raw column names; the first is the ID column.
        clean_name: the name under which the clean table is stored.
        clean_schema: the clean table's columns after ``row_original``, as ``name type`` pairs.
        numbers: the fields expected to be numeric.
        dates: the fields expected to be dates.
        date_layouts: the date formats used by this source.
        other_headers: ``(header, field)`` pairs mapping alternative source headers to field names.
    """

    name: str
    fields: tuple[str, ...]
    clean_name: str
    clean_schema: str
    numbers: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    date_layouts: DateFormats = DateFormats()
    other_headers: tuple[tuple[str, str], ...] = ()

    @property
    def id(self) -> str:
        """The name of the ID column. IDs may be null or duplicated."""
        return self.fields[0]

    @property
    def clean_types(self) -> dict[str, str]:
        """The clean table's data types by column name, in schema order."""
        return {
            ROW_NUMBER_COL: "bigint",
            **dict(column.split() for column in self.clean_schema.split(", ")),
        }


SALES = Table(
    name="store_sales",
    fields=(
        "order_id",
        "sale_date",
        "customer_id",
        "product",
        "amount",
        "region",
        "salesperson",
        "status",
        "quantity",
        "discount_pct",
    ),
    clean_name="sales_clean",
    clean_schema=(
        "order_id string, sale_date date, customer_id string, product string, amount bigint, region string, "
        "salesperson string, status string, quantity bigint, discount_pct double, month int, quarter int, "
        "amount_after_discount bigint, clean_region string"
    ),
    numbers=("amount", "quantity", "discount_pct"),
    dates=("sale_date",),
    date_layouts=DateFormats(padded=True, short_year_separators="/"),
    other_headers=(("date", "sale_date"),),
)

EMPLOYEES = Table(
    name="employees",
    fields=(
        "emp_id",
        "full_name",
        "gender",
        "birth_year",
        "age",
        "city",
        "email",
        "department",
        "job_title",
        "hire_date",
        "salary_k_vnd",
        "education",
        "perf_score",
        "leave_days",
    ),
    clean_name="hr_clean",
    clean_schema=(
        "emp_id string, full_name string, gender string, birth_year bigint, age bigint, city string, email string, "
        "department string, job_title string, hire_date date, salary_vnd double, education string, "
        "perf_score double, leave_days bigint, tenure_years double"
    ),
    numbers=("birth_year", "age", "salary_k_vnd", "perf_score", "leave_days"),
    dates=("hire_date",),
    date_layouts=DateFormats(padded=True, short_year_separators=""),
    other_headers=(("position", "job_title"),),
)

CUSTOMERS = Table(
    name="shop_customers",
    fields=(
        "customer_id",
        "full_name",
        "email",
        "phone",
        "city",
        "registration_date",
        "membership_tier",
    ),
    clean_name="customers_clean",
    clean_schema=(
        "customer_id string, full_name string, email string, phone string, city string, registration_date date, "
        "membership_tier string"
    ),
    dates=("registration_date",),
)

PRODUCTS = Table(
    name="shop_products",
    fields=(
        "product_id",
        "product_name",
        "category",
        "price_vnd",
        "stock_qty",
        "weight_kg",
        "status",
    ),
    clean_name="products_clean",
    clean_schema=(
        "product_id string, product_name string, category string, price_vnd bigint, stock_qty bigint, "
        "weight_kg double, status string"
    ),
    numbers=("price_vnd", "stock_qty", "weight_kg"),
)

ORDERS = Table(
    name="shop_orders",
    fields=(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "ship_date",
        "quantity",
        "unit_price_vnd",
        "total_amount",
        "currency",
        "shipping_address",
        "discount_pct",
        "payment_method",
    ),
    clean_name="orders_clean",
    clean_schema=(
        "order_id string, customer_id string, product_id string, order_date date, ship_date date, quantity bigint, "
        "unit_price_vnd bigint, total_amount bigint, currency string, shipping_address string, discount_pct double, "
        "payment_method string, addr_street string, addr_district string, addr_city string, "
        "amount_after_discount bigint"
    ),
    numbers=("quantity", "unit_price_vnd", "total_amount", "discount_pct"),
    dates=("order_date", "ship_date"),
)

SUPPLIERS = Table(
    name="supplier_master",
    fields=(
        "supplier_id",
        "supplier_name",
        "email",
        "phone",
        "city",
        "payment_terms",
        "is_active",
    ),
    clean_name="suppliers_clean",
    clean_schema=(
        "supplier_id string, supplier_name string, email string, phone string, city string, payment_terms string, "
        "is_active string"
    ),
)

INVENTORY = Table(
    name="inventory",
    fields=(
        "item_id",
        "item_name",
        "category",
        "unit",
        "stock_qty",
        "reorder_point",
        "max_stock",
        "unit_cost_vnd",
        "warehouse_location",
        "last_updated",
        "supplier_id",
    ),
    clean_name="inventory_clean",
    clean_schema=(
        "item_id string, item_name string, category string, unit string, stock_qty bigint, reorder_point bigint, "
        "max_stock bigint, unit_cost_vnd bigint, warehouse_location string, last_updated date, supplier_id string, "
        "needs_reorder string"
    ),
    numbers=("stock_qty", "reorder_point", "max_stock", "unit_cost_vnd"),
    dates=("last_updated",),
    date_layouts=DateFormats(month_first=False),
)

PURCHASES = Table(
    name="purchase_orders",
    fields=(
        "po_id",
        "supplier_id",
        "item_id",
        "order_date",
        "expected_date",
        "quantity",
        "unit_cost_vnd",
        "total_amount",
        "currency",
        "status",
        "notes",
    ),
    clean_name="purchase_orders_clean",
    clean_schema=(
        "po_id string, supplier_id string, item_id string, order_date date, expected_date date, quantity bigint, "
        "unit_cost_vnd bigint, total_amount bigint, currency string, status string, notes string"
    ),
    numbers=("quantity", "unit_cost_vnd", "total_amount"),
    dates=("order_date", "expected_date"),
    date_layouts=DateFormats(month_first=False),
)

MOVEMENTS = Table(
    name="stock_movements",
    fields=(
        "movement_id",
        "item_id",
        "movement_type",
        "quantity",
        "movement_date",
        "reference_po",
        "warehouse",
        "handled_by",
        "notes",
    ),
    clean_name="movements_clean",
    clean_schema=(
        "movement_id string, item_id string, movement_type string, quantity double, movement_date date, "
        "reference_po string, warehouse string, handled_by string, notes string"
    ),
    numbers=("quantity",),
    dates=("movement_date",),
    date_layouts=DateFormats(month_first=False),
)

# Each group is in dependency order: parent tables come before the tables that reference them.
SHOP_TABLES = (CUSTOMERS, PRODUCTS, ORDERS)
SUPPLY_CHAIN_TABLES = (SUPPLIERS, INVENTORY, PURCHASES, MOVEMENTS)
ALL_TABLES = (SALES, EMPLOYEES, *SHOP_TABLES, *SUPPLY_CHAIN_TABLES)


@dataclass(frozen=True)
class ForeignKey:
    """A column of ``child`` that references the ID of ``parent``. Orphan rows are flagged with ``flag_type``.

    ``required_when`` is an optional SQL predicate on the row being cleaned, for keys that only some rows require.
    """

    child: Table
    column: str
    parent: Table
    flag_type: str
    required_when: str | None = None

    @property
    def marker(self) -> str:
        """The name of the boolean column that marks rows violating this foreign key."""
        return f"{self.column}_orphan"


MOVEMENT_ITEM_FK = ForeignKey(MOVEMENTS, "item_id", INVENTORY, "ORPHAN_MOVEMENT")
MOVEMENT_PURCHASE_FK = ForeignKey(
    MOVEMENTS,
    "reference_po",
    PURCHASES,
    "ORPHAN_REF_PO",
    required_when="cites_purchase",
)
FOREIGN_KEYS = (
    ForeignKey(ORDERS, "customer_id", CUSTOMERS, "ORPHAN_ORDER"),
    ForeignKey(ORDERS, "product_id", PRODUCTS, "ORPHAN_ORDER"),
    ForeignKey(INVENTORY, "supplier_id", SUPPLIERS, "ORPHAN_ITEM"),
    ForeignKey(PURCHASES, "supplier_id", SUPPLIERS, "ORPHAN_PO"),
    ForeignKey(PURCHASES, "item_id", INVENTORY, "ORPHAN_PO"),
    MOVEMENT_ITEM_FK,
    MOVEMENT_PURCHASE_FK,
)


def get_foreign_keys(*child_tables: Table) -> list[ForeignKey]:
    """Return the foreign keys defined on the given child tables."""
    return [fk for fk in FOREIGN_KEYS if fk.child in child_tables]
