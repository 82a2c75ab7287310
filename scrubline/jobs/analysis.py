"""Analysis jobs that build reports from the stored clean tables without rerunning the cleaning job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scrubline.jobs.layout import SHOP_AUDIT_TABLES
from scrubline.reports import (
    headline,
    inventory,
    movements,
    procurement,
    shop,
    suppliers,
)
from scrubline.session import map_concurrently, run_concurrently
from scrubline.sources.inputs import InputFolder
from scrubline.sources.outputs import OutputFolder
from scrubline.sources.storage import short_lived_scratch, stage
from scrubline.sources.tables import (
    ORDERS,
    ROW_NUMBER_COL,
    SHOP_TABLES,
    SUPPLY_CHAIN_TABLES,
)

KPI_REPORT_NAME = "supply_chain_headline"
SHOP_REPORT_NAME = "shop_revenue"


@short_lived_scratch()
def run_analysis(stored: InputFolder, outputs: OutputFolder) -> DataFrame:
    """Write the supplier, inventory, procurement and movement reports, and return the stored KPI row.

    Fails fast, listing every clean table that is missing from ``stored``.
    """
    outputs.protect(stored)
    stored.require(table.clean_name for table in SUPPLY_CHAIN_TABLES)
    suppliers_df, inventory_df, purchases_df, movements_df = map_concurrently(
        stored.clean, SUPPLY_CHAIN_TABLES
    )
    spend_df, categories_df, flows_df = run_concurrently(
        [
            lambda: suppliers.aggregate_spend_by_name(purchases_df, suppliers_df),
            lambda: stage(inventory.get_item_categories(inventory_df), "categories"),
            lambda: stage(
                movements.aggregate_flows(
                    movements.to_movement_flows(movements_df), *movements.FLOW_KEYS
                ),
                "flows",
            ),
        ]
    )
    report_builders = {
        "top_suppliers": lambda: suppliers.largest(spend_df),
        "top_supplier_cancel_rates": lambda: suppliers.compute_cancel_rates(spend_df),
        "payment_terms_mix": lambda: suppliers.summarize_payment_terms(suppliers_df),
        "po_value_by_city": lambda: suppliers.aggregate_spend_by_city(
            purchases_df, suppliers_df
        ),
        "inventory_health_by_category": lambda: inventory.summarize_inventory_by_category(
            inventory_df
        ),
        "top_inventory_items": lambda: inventory.get_top_items_by_value(inventory_df),
        "monthly_po_value": lambda: procurement.compute_monthly_spend(purchases_df),
        "monthly_category_po_value": lambda: procurement.compute_monthly_spend_by_category(
            purchases_df, categories_df
        ),
        "lead_time_histogram": lambda: procurement.build_lead_time_histogram(
            purchases_df
        ),
        "lead_time_summary": lambda: procurement.summarize_lead_times(
            purchases_df.filter(procurement.NOT_CANCELLED)
        ),
        "lead_time_by_category": lambda: procurement.summarize_lead_times_by_category(
            purchases_df, categories_df
        ),
        "quantity_by_movement_type": lambda: movements.summarize_by_movement_type(
            flows_df
        ),
        "movement_type_category_counts": lambda: movements.count_by_type_and_category(
            flows_df, categories_df
        ),
        "monthly_net_flow": lambda: movements.compute_monthly_net_flow(flows_df),
        "top_outbound_items": lambda: movements.get_top_issued_items(
            flows_df, inventory_df
        ),
        "return_rate_by_category": lambda: movements.compute_return_rates(
            flows_df, categories_df
        ),
        "supply_chain_recommendations": lambda: headline.build_recommendations(
            purchases_df, inventory_df, categories_df
        ),
    }
    reports = dict(
        zip(
            report_builders,
            map_concurrently(
                lambda name: outputs.write(name, report_builders[name]()),
                report_builders,
            ),
        )
    )
    kpis_df = headline.compute_kpis(
        purchases_df,
        inventory_df,
        flows_df,
        reports["top_suppliers"],
        reports["monthly_po_value"],
    )
    return outputs.write(KPI_REPORT_NAME, kpis_df)


@short_lived_scratch()
def run_shop_analysis(stored: InputFolder, outputs: OutputFolder) -> DataFrame:
    """Overwrite the shop's revenue and buyer report, including all subtotals, and return the stored result.

    Fails fast, listing every clean table or flag table that is missing from ``stored``.
    """
    outputs.protect(stored)
    stored.require(
        [*(table.clean_name for table in SHOP_TABLES), SHOP_AUDIT_TABLES.flag_name]
    )
    customers_df, products_df, orders_df = map_concurrently(stored.clean, SHOP_TABLES)
    flags_df = stored.read(
        SHOP_AUDIT_TABLES.flag_name,
        {ROW_NUMBER_COL: "bigint", "flag_type": "string"},
        part=ORDERS.name,
    )
    return outputs.write(
        SHOP_REPORT_NAME,
        shop.build_revenue_cube(orders_df, flags_df, products_df, customers_df),
    )
