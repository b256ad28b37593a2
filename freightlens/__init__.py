"""Shipment analytics on Spark.

Loads and validates a star of warehouses, customers and shipments; derives
delivery status, transit days, delivery dates, cost and profit from raw
bookings; merges the operational change feed; and answers questions about
on-time delivery, revenue growth, margins, transit delays and customers as
DataFrame plans.
"""

__version__ = "0.1.0"
