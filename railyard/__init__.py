"""railyard: a Spark warehouse for rail-freight shipment files.

Dropped spreadsheet and CSV files are validated, typed and landed, deduplicated,
folded into a star schema (wagon, sender, consignee and cargo dimensions and a
shipment fact) with newer-wins upserts, merged into a wide datamart, and reported on.
"""
