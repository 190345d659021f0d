"""Reusable DataFrame building blocks: order status, priced baskets, totals, tests."""
