"""Business metrics, implemented as DataFrame transformations.

A ``facts`` argument has one row per order (see ``comptoir.models.facts``), which prevents double
counting. All order statuses are included; filter ``facts`` first to exclude any. Revenue is the
sum of payments, except for products and categories, where it is the sum of order line amounts.
"""
