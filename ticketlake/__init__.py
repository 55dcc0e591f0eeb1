"""ticketlake: Spark analytics for vehicle-service support tickets.

Intake JSON Lines are curated into a market-partitioned Parquet table,
enriched with age and duration columns at a reporting time, and summarised
into service KPIs, data-quality audits, customer and dealer analytics,
streaming jobs and simple predictive models.
"""

__version__ = "0.1.0"
