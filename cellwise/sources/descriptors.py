"""The eight operator source tables and how each is landed.

A descriptor is all the ingestion job needs to land a table: adding a source
means adding a descriptor, nothing else.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SourceDescriptor:
    name: str            # short name; also the file name of a file source
    dataset: str         # dataset name used in quality metrics
    source_table: str    # qualified name at the source database
    bronze_table: str
    silver_table: str | None    # None: landed only
    primary_key: str
    description: str

    @property
    def bronze_comment(self) -> str:
        return f"Bronze layer: {self.description}"


# Source table, landing names, declared key and description of each source.
SOURCES: tuple[SourceDescriptor, ...] = (
    SourceDescriptor("customers", "Customers", "dbo.Customers",
                     "customers_bronze", "customers_silver", "CustomerID",
                     "People and companies with an account, one row per change"),
    SourceDescriptor("plans", "Plans", "dbo.Plans",
                     "plans_bronze", "plans_silver", "PlanID",
                     "Tariffs on offer: monthly price and what it includes"),
    SourceDescriptor("subscriptions", "Subscriptions", "dbo.Subscriptions",
                     "subscriptions_bronze", "subscriptions_silver", "SubscriptionID",
                     "Lines: which customer has which plan, and since when"),
    SourceDescriptor("billing", "Billing", "dbo.Billing",
                     "billing_bronze", "billing_silver", "BillingID",
                     "Monthly bills and how far they are paid"),
    SourceDescriptor("usage_data", "UsageData", "dbo.UsageData",
                     "usage_data_bronze", "usage_data_silver", "UsageID",
                     "What each line used per day: gigabytes, minutes, texts, roaming"),
    SourceDescriptor("service_tickets", "CustomerServiceTickets", "dbo.CustomerServiceTickets",
                     "customer_service_tickets_bronze", "customer_service_tickets_silver",
                     "TicketID", "Requests to the service desk, one row per change"),
    SourceDescriptor("device_inventory", "DeviceInventory", "dbo.DeviceInventory",
                     "device_inventory_bronze", "device_inventory_silver", "DeviceID",
                     "Handsets and other devices, in use or in stock"),
    SourceDescriptor("network_towers", "NetworkTowers", "dbo.NetworkTowers",
                     "network_towers_bronze", "network_towers_silver", "TowerID",
                     "Cell sites with their place, range and state"),
)

# Landed with the reports that need it, not by the nightly refresh.
PAYMENTS = SourceDescriptor("payments", "Payments", "dbo.Payments", "payments_bronze", None, "PaymentID",
                            "Money received for bills, as the payment provider reports it")

_BY_NAME = {d.name: d for d in SOURCES}


def descriptor(name: str) -> SourceDescriptor:
    """Look a descriptor up by short name, dataset name or source table."""
    if name in _BY_NAME:
        return _BY_NAME[name]
    for d in SOURCES:
        if name in (d.dataset, d.source_table, d.bronze_table, d.silver_table):
            return d
    raise KeyError(f"unknown source {name!r}")
