"""Demand and revenue measures for a single sale.

Sales columns are 32-bit and are widened to double before multiplying. NaN and infinite inputs are
treated as null, so one invalid row cannot corrupt an aggregate.
"""

from pricewalk.functions.numeric import finite_or_null

# Quantity in kilograms or litres: unit size times units sold.
SALES_AMOUNT = f"(double({finite_or_null('sales_qty_base')}) * sales_qty)"

# The price is per kilogram or litre.
REVENUE = f"({SALES_AMOUNT} * double({finite_or_null('price')}))"
