"""Rental analytics on Spark: warehouse loads, reports, desk operations, access audit and analytics."""
