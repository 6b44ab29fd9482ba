"""Revenue per customer state as connected steps, so that a rerun calculates only what a change affects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.plans.fiscal import clean_upper, distinct_items, quantity_number
from rivulet.sinks.reuse import Step, StepGraph, StepStore


def invoice_nets(items: DataFrame, subtract_discount: bool = True) -> DataFrame:
    """The sum of line nets of each invoice, repeated items once."""
    net = quantity_number() * F.col("unit_price")
    if subtract_discount:
        net = net - F.coalesce("discount", F.lit(0.0))
    return distinct_items(items.select("item_id", "invoice_id", net.alias("net"))).groupBy("invoice_id").agg(F.sum("net").alias("net"))


def customer_states(companies: DataFrame) -> DataFrame:
    return companies.select("company_id", clean_upper("state").alias("state"))


def revenue_by_state(nets: DataFrame, customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """The sum of nets per state over all invoices with items; unknown companies have state null."""
    return (nets.join(invoices.select("invoice_id", "company_id"), "invoice_id").join(customers, "company_id", "left")
            .groupBy("state").agg(F.sum("net").alias("net_total")))


def state_revenue(store: StepStore, invoices: DataFrame, items: DataFrame, companies: DataFrame,
                  settings: dict[str, dict] | None = None) -> tuple[DataFrame, list[str]]:
    """The report, and the names of the steps that had to be calculated for it.

    ``settings`` gives steps settings by name: nets takes ``subtract_discount``, and every
    step a ``label`` and ``timeout_seconds``, which don't matter for reuse.
    """
    given = settings or {}
    steps = {
        "nets": Step(invoice_nets, ["invoice_items"], given.get("nets", {})),
        "customers": Step(customer_states, ["companies"], given.get("customers", {})),
        "report": Step(revenue_by_state, ["nets", "customers", "invoices"], given.get("report", {})),
    }
    graph = StepGraph(store, steps, {"invoices": invoices, "invoice_items": items, "companies": companies})
    report = graph.result("report")
    return report, sorted(graph.calculated)
