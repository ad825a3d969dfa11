from decimal import Decimal

from medallion_spark import contracts as C


def listing_rows(spark, rows):
    """Listing rows with every column of the contract; unspecified fields are null.
    Values are made up for the test."""
    full = []
    for i, r in enumerate(rows):
        base = {c: None for c in C.LISTING_COLUMNS}
        base["listing_id"] = f"id{i}"
        base["price_usd"] = Decimal("1.00")
        base["listing_type"] = "Sale"
        base.update(r)
        for k in ("price_usd", "price_per_sqr", "total_area_m2", "ceiling_height"):
            if base[k] is not None and not isinstance(base[k], Decimal):
                base[k] = Decimal(str(base[k]))
        full.append(tuple(base[c] for c in C.LISTING_COLUMNS))
    return spark.createDataFrame(full, C.LISTING_SCHEMA)
