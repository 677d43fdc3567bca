"""Price analyses on small landing tables, worked out by hand. All prices are made up."""

import datetime as dt
from decimal import Decimal

from nodal.operators import marts, prices, staging
from tests.helpers import landed


def hourly(spark, rows):
    return marts.hourly_by_location(staging.stage_prices(landed(spark, rows)))


def price(location, hour, value, date="03/17/2026", **more):
    return {"location_name": location, "hour_ending": str(hour), "market_date": date, "locational_marginal_price": value, **more}


def test_hour_of_day_quantiles_interpolate(spark):
    rows = [price("A", 1, str(10 * d), f"03/{d:02}/2026") for d in range(10, 15)] + [price("A", 1, "n/a", "03/20/2026"), price("A", 2, "7", "03/20/2026")]
    found = {r["local_hour"]: tuple(r)[2:] for r in prices.price_by_hour_of_day(hourly(spark, rows)).collect()}
    assert found == {0: (5, 120.0, 102.0, 120.0, 138.0), 1: (1, 7.0, 7.0, 7.0, 7.0)}


def test_basis_needs_both_prices_and_leaves_the_hub_out(spark):
    rows = [price("HUB", 1, "10"), price("HUB", 2, "n/a"), price("HUB", 3, "10"), price("HUB", 4, "10")]
    rows += [price("A", 1, "11"), price("A", 2, "99"), price("A", 3, "8"), price("A", 4, "11"), price("A", 5, "50"), price("B", 2, "1")]
    found = prices.hub_basis(hourly(spark, rows), "HUB").collect()
    assert [tuple(r) for r in found] == [(dt.date(2026, 3, 1), "A", 3, Decimal("0"), Decimal("1.333333333"), 2)]
    assert prices.hub_basis(hourly(spark, rows), "nowhere").count() == 0


def test_components_add_up_to_the_price(spark):
    part = lambda e, c, m: {"energy_component": e, "congestion_component": c, "marginal_loss_component": m}
    rows = [price("A", 1, "10", **part("9", "0.5", "0.5")), price("A", 2, "11", **part("10", "0", "1")), price("A", 3, "12", **part("11", None, "1"))]
    rows += [price("A", 24, "5", "03/31/2026", **part("5", "0.00", "0")), price("A", 25, "6", "03/31/2026", **part("5", "-1", "2"))]
    found = {r["month"]: tuple(r)[2:] for r in prices.monthly_price_components(staging.stage_prices(landed(spark, rows))).collect()}
    third = lambda x: Decimal(x).quantize(Decimal("1e-9"))
    assert found == {
        dt.date(2026, 3, 1): (3, third("8.666666667"), third("8"), third("0.166666667"), third("0.5"), 1),
        dt.date(2026, 4, 1): (1, Decimal(6), Decimal(5), Decimal(-1), Decimal(2), 1),
    }


def test_corrections_move_days_and_unchanged_copies_do_not(spark):
    version = lambda load, row, **more: {"load_id": load, "source_row_number": row, **more}
    rows = [
        price("A", 1, "10", **version("9.0", "7")), price("A", 1, "14", **version("10.5", "7")),
        price("A", 2, "20", **version("9.0", "8")), price("A", 2, "20", **version("10.5", "8")),
        price("B", 1, "5", **version("9.0", "9")), price("B", 1, "5", **version("10.5", "9")),
        price("C", 1, "5", **version("9.0", "10")), price("D", 1, "5", **version("10.5", "10")),
    ]
    found = {r["location_name"]: tuple(None if v is None else float(v) for v in r[2:]) for r in prices.correction_impact(landed(spark, rows)).collect()}
    assert found == {
        "A": (15.0, 17.0, 2.0, 20.0, 20.0, 0.0),
        "C": (5.0, None, None, 5.0, None, None),
        "D": (None, 5.0, None, None, 5.0, None),
    }
