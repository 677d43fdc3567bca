"""Small builders for test inputs."""

from nodal.schemas import LANDED_COLUMNS


def landed(spark, rows):
    """Landing rows from dicts; missing columns are filled with plausible text."""
    full = []
    for i, r in enumerate(rows):
        base = {
            "market_date": "03/17/2026",
            "hour_ending": "01",
            "location_id": "4000",
            "location_name": "HUB",
            "location_type": "HUB",
            "locational_marginal_price": "30.00",
            "energy_component": "29.50",
            "congestion_component": "0.25",
            "marginal_loss_component": "0.25",
            "source_file": "dalmp_t_20260317.csv",
            "source_row_number": str(7 + i),
            "load_id": "1773700000.000000",
            "row_id": f"r{i:05d}",
        }
        base.update(r)
        full.append(tuple(base[c] for c in LANDED_COLUMNS))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in LANDED_COLUMNS))
