"""Warehouse models, defined as DataFrame transformations.

The models have two grains, whose totals differ by design. ``int_sales`` and the marts built on it
have one row per combination of line item *and* payment, so sums over them overstate revenue.
``order_facts`` has one row per order and is the basis for all business metrics.
"""
